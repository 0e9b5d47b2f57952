WITH days AS {archived_days}, shifted AS (
    SELECT d.*, lag1, lag3, lag7 FROM days d
    LEFT JOIN days lag1 ON lag1.location_id = d.location_id AND lag1.date = d.date - 1
    LEFT JOIN days lag3 ON lag3.location_id = d.location_id AND lag3.date = d.date - 3
    LEFT JOIN days lag7 ON lag7.location_id = d.location_id AND lag7.date = d.date - 7
)
SELECT * FROM {feature_columns of shifted}
