SELECT * FROM (
    SELECT location_id, fetched_at::DATE AS origin_date,
        last(forecast_id ORDER BY fetched_at, forecast_id) AS weather_forecast_id
    FROM weather_forecasts GROUP BY ALL
) JOIN (
    SELECT location_id, fetched_at::DATE AS origin_date,
        last(forecast_id ORDER BY fetched_at, forecast_id) AS pollution_forecast_id
    FROM pollution_forecasts GROUP BY ALL
) USING (location_id, origin_date)
