SELECT forecast_id, entry_no, location_id, entry.dt AS dt, make_timestamp(entry.dt * 1000000)::DATE AS date,
    if(entry.main.temp::TEXT LIKE '%nan', NULL, entry.main.temp) AS temp,
    if(entry.main.humidity::TEXT LIKE '%nan', NULL, entry.main.humidity) AS humidity,
    if(entry.wind.speed::TEXT LIKE '%nan', NULL, entry.wind.speed) AS wind_speed
FROM (
    SELECT forecast_id, location_id, unnest(list) AS entry, generate_subscripts(list, 1)::INT - 1 AS entry_no
    FROM weather_forecasts
)
