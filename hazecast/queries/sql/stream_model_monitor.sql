WITH models AS {served_model}, features AS {stream_feature_upsert}
SELECT date, (SELECT version FROM models) AS version, count(*) AS n, avg(prediction - us_aqi) AS bias,
    avg(abs(prediction - us_aqi)) AS mae, avg((prediction - us_aqi) ^ 2) AS mse
FROM features JOIN {predictions of features} USING (location_id, date) GROUP BY date
