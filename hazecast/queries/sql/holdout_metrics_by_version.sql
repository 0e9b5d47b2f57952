WITH models AS (FROM model_versions), holdout AS {holdout_features}, measured AS (
    SELECT model_id, count(*) AS n, avg((prediction - us_aqi) ^ 2) AS mse,
        CASE WHEN min(us_aqi) = max(us_aqi) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(us_aqi) END AS r2
    FROM holdout JOIN {predictions of holdout} USING (location_id, date)
    GROUP BY model_id
)
SELECT model_id, name, version, version = max(version) OVER (PARTITION BY name) AS is_latest,
    coalesce(n, 0) AS holdout_rows, measured.mse, measured.r2
FROM models LEFT JOIN measured USING (model_id)
