WITH closed AS {stream_daily_rollup}
SELECT * FROM {lookback_lags of closed}
