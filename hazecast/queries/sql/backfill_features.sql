WITH days AS {backfilled_means}
SELECT * FROM {row_lags of days} WHERE COLUMNS(*) IS NOT NULL
