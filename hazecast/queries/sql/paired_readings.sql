SELECT location_id, dt, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3,
    w.date, w.is_late OR p.is_late AS is_late
FROM {dated_readings of weather_hourly} w JOIN {dated_readings of pollution_hourly} p USING (location_id, dt)
