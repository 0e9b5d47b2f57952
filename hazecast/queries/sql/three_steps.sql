-- The input holds, for each location and origin_date, the known days and the measures expected on later ones.
WITH step0 AS MATERIALIZED (
    SELECT * REPLACE (if(date <= origin_date, us_aqi, NULL) AS us_aqi), 1 AS horizon FROM $input
), step1 AS MATERIALIZED {forecast_step of step0}, step2 AS MATERIALIZED {forecast_step of step1},
step3 AS MATERIALIZED {forecast_step of step2}
SELECT o.location_id, o.origin_date, o.horizon, o.origin_date + o.horizon AS date, s.us_aqi::BIGINT AS predicted_aqi,
    if(s.us_aqi IS NULL, 'missing_input', 'ok') AS status
FROM (SELECT location_id, origin_date, unnest([1, 2, 3]) AS horizon FROM step0 WHERE date = origin_date) o
LEFT JOIN step3 s
    ON s.location_id = o.location_id AND s.origin_date = o.origin_date AND s.date = o.origin_date + o.horizon
WHERE EXISTS (FROM models)
