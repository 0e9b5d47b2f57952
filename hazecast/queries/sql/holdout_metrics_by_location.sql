WITH models AS {served_model}, holdout AS {holdout_features}
SELECT location_id, count(*) AS holdout_rows, avg(prediction - us_aqi) AS bias, avg((prediction - us_aqi) ^ 2) AS mse,
    CASE WHEN min(us_aqi) = max(us_aqi) THEN (mse = 0)::DOUBLE ELSE 1 - mse / var_pop(us_aqi) END AS r2,
    avg((aqi_lag_1_day - us_aqi) ^ 2) AS persistence_mse
FROM holdout JOIN {predictions of holdout} USING (location_id, date)
GROUP BY location_id
