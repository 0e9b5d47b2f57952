WITH days AS {daily_means}
SELECT * FROM {row_lags of days} WHERE date < '2026-03-04'
UNION ALL
SELECT * FROM {lookback_lags of days} WHERE date = '2026-03-04'
