SELECT feed, location_id, dt, response_id, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3 FROM (
    SELECT 'weather' AS feed, e.*, fetched_at FROM {weather_history_scan} e JOIN weather_responses USING (response_id)
    UNION ALL BY NAME
    SELECT 'pollution' AS feed, e.*, fetched_at
    FROM {pollution_history_scan} e JOIN pollution_responses USING (response_id)
)
WHERE dt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, location_id, dt ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
) = 1
