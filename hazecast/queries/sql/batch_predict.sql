WITH models AS {served_model}, features AS {lag_features}
SELECT location_id, date, (SELECT version FROM models) AS version, us_aqi, prediction,
    round_even(prediction, 0)::BIGINT AS predicted_aqi
FROM features LEFT JOIN {predictions of features} USING (location_id, date)
WHERE EXISTS (FROM models)
