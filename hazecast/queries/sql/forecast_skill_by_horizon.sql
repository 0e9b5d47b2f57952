WITH models AS {served_model}, chosen AS {last_fetches_by_day}, days AS (SELECT * EXCLUDE (pairs) FROM {daily_means}),
around_origins AS (
    SELECT days.*, origin_date FROM days JOIN chosen USING (location_id) WHERE date <= origin_date
    UNION ALL BY NAME
    FROM {filled_inputs of chosen} WHERE date > origin_date
), judged AS (
    SELECT horizon, predicted_aqi - truth.us_aqi AS miss, origin.us_aqi - truth.us_aqi AS drift
    FROM {three_steps of around_origins} s
    JOIN days truth ON truth.location_id = s.location_id AND truth.date = s.date
    JOIN days origin ON origin.location_id = s.location_id AND origin.date = s.origin_date
    WHERE status = 'ok' AND s.date < '2026-03-05' AND truth.us_aqi IS NOT NULL
)
SELECT horizon, count(miss) AS n, avg(abs(miss)) AS mae, avg(miss ^ 2) AS mse, avg(drift ^ 2) AS persistence_mse
FROM (SELECT unnest([1, 2, 3]) AS horizon) LEFT JOIN judged USING (horizon) GROUP BY ALL
