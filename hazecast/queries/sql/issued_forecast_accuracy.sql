WITH counted AS (
    SELECT *, issue_date + horizon AS date FROM issued_forecasts
    QUALIFY row_number() OVER (PARTITION BY location_id, issue_date, horizon ORDER BY issued_at DESC, issue_id DESC) = 1
), judged AS (
    SELECT version, horizon, predicted_aqi, if(predicted_aqi IS NULL, NULL, us_aqi) AS truth,
        predicted_aqi - truth AS miss
    FROM counted LEFT JOIN (FROM {combined_daily_history} WHERE date < '2026-03-05') USING (location_id, date)
), measured AS (
    SELECT version, horizon, count(*) AS forecasts, count(*) - count(predicted_aqi) AS missing,
        count(predicted_aqi) - count(miss) AS unobserved, count(miss) AS n,
        avg(miss) AS bias, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
        CASE WHEN min(truth) = max(truth) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(truth) END AS r2
    FROM judged GROUP BY version, horizon
)
FROM measured
LEFT JOIN (SELECT version, mse AS recorded_mse FROM model_versions WHERE name = 'daily_index') USING (version)
