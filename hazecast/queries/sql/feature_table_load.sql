SELECT * FROM {lag_features} WHERE COLUMNS(*) IS NOT NULL
