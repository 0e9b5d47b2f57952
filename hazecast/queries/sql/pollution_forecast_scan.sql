SELECT forecast_id, entry_no, location_id, entry.dt AS dt, make_timestamp(entry.dt * 1000000)::DATE AS date,
    if(entry.main.aqi::TEXT LIKE '%nan', NULL, entry.main.aqi) AS aqi,
    if(entry.components.co::TEXT LIKE '%nan', NULL, entry.components.co) AS co,
    if(entry.components.no2::TEXT LIKE '%nan', NULL, entry.components.no2) AS no2,
    if(entry.components.o3::TEXT LIKE '%nan', NULL, entry.components.o3) AS o3,
    if(entry.components.so2::TEXT LIKE '%nan', NULL, entry.components.so2) AS so2,
    if(entry.components.pm2_5::TEXT LIKE '%nan', NULL, entry.components.pm2_5) AS pm2_5,
    if(entry.components.pm10::TEXT LIKE '%nan', NULL, entry.components.pm10) AS pm10,
    if(entry.components.nh3::TEXT LIKE '%nan', NULL, entry.components.nh3) AS nh3
FROM (
    SELECT forecast_id, location_id, unnest(list) AS entry, generate_subscripts(list, 1)::INT - 1 AS entry_no
    FROM pollution_forecasts
)
