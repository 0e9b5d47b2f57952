WITH days AS {daily_means}
SELECT * FROM {row_lags of days} WHERE date < '2026-02-20'
UNION ALL
SELECT * FROM {lookback_lags of days} WHERE date BETWEEN '2026-02-20' AND '2026-03-04'
