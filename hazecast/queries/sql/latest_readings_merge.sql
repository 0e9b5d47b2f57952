SELECT location_id, dt, aqi, co, no2, o3, so2, pm2_5, pm10, nh3,
    count(*) OVER (PARTITION BY location_id, dt) AS deliveries
FROM {dated_readings of pollution_hourly}
QUALIFY row_number() OVER (
    PARTITION BY location_id, dt
    ORDER BY fetched_at DESC, aqi DESC, co DESC, no2 DESC, o3 DESC, so2 DESC, pm2_5 DESC, pm10 DESC, nh3 DESC
) = 1
