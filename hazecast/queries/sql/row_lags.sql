WITH shifted AS (
    SELECT *, lag(d, 1) OVER w AS lag1, lag(d, 3) OVER w AS lag3, lag(d, 7) OVER w AS lag7
    FROM $input d WINDOW w AS (PARTITION BY location_id ORDER BY date)
)
SELECT * FROM {feature_columns of shifted}
