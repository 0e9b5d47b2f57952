WITH days AS (FROM {daily_means} WHERE date < '2026-03-05')
SELECT location_id, date, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3, us_aqi
FROM {row_lags of days} WHERE date >= '2026-02-24' AND COLUMNS(*) IS NOT NULL
