-- Each row of the input names the weather and the pollution fetch that an origin uses.
WITH means AS {forecast_daily_means}, joined AS (
    SELECT c.location_id, origin_date, w.date, w.temp, w.humidity, w.wind_speed,
        p.aqi, p.co, p.no2, p.o3, p.so2, p.pm2_5, p.pm10, p.nh3
    FROM $input c
    JOIN means w ON w.feed = 'weather' AND w.forecast_id = weather_forecast_id
    JOIN means p ON p.feed = 'pollution' AND p.forecast_id = pollution_forecast_id AND p.date = w.date
)
SELECT location_id, origin_date, date,
    coalesce(
        last_value(COLUMNS(* EXCLUDE (location_id, origin_date, date)) IGNORE NULLS) OVER (w ORDER BY date),
        last_value(COLUMNS(* EXCLUDE (location_id, origin_date, date)) IGNORE NULLS) OVER (w ORDER BY date DESC)
    ),
    NULL::DOUBLE AS us_aqi
FROM joined WINDOW w AS (PARTITION BY location_id, origin_date)
