SELECT date, row_number() OVER (PARTITION BY date ORDER BY round(us_aqi, 6) DESC, location_id)::INT AS place,
    location_id, name, us_aqi, main_pollutant
FROM {daily_us_aqi} LEFT JOIN locations USING (location_id)
WHERE us_aqi IS NOT NULL
QUALIFY place <= 10
