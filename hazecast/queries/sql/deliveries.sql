SELECT 'weather' AS feed, location_id, dt, date, fetched_at, is_late FROM {dated_readings of weather_hourly}
UNION ALL
SELECT 'pollution', location_id, dt, date, fetched_at, is_late FROM {dated_readings of pollution_hourly}
