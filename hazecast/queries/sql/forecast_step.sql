-- The input holds each origin's days, all with the same `horizon`. The day at that horizon gets its predicted index.
WITH targets AS MATERIALIZED (
    SELECT d.*, lag1, lag3, lag7 FROM $input d
    JOIN $input lag1 ON lag1.location_id = d.location_id AND lag1.origin_date = d.origin_date AND lag1.date = d.date - 1
    JOIN $input lag3 ON lag3.location_id = d.location_id AND lag3.origin_date = d.origin_date AND lag3.date = d.date - 3
    JOIN $input lag7 ON lag7.location_id = d.location_id AND lag7.origin_date = d.origin_date AND lag7.date = d.date - 7
    WHERE d.date = d.origin_date + d.horizon
), target_features AS {feature_columns of targets}
SELECT d.* REPLACE (
    if(date = origin_date + horizon, round_even(prediction, 0), us_aqi) AS us_aqi, horizon + 1 AS horizon
)
FROM $input d LEFT JOIN {predictions of target_features} USING (location_id, date)
