WITH days AS {archived_days}
SELECT * FROM {row_lags of days}
