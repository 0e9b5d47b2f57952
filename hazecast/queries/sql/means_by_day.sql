WITH averaged AS (
    SELECT location_id, date, count(*) AS pairs, avg(COLUMNS(* EXCLUDE (location_id, date)))
    FROM (SELECT location_id, date, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3 FROM $input)
    GROUP BY location_id, date
)
SELECT * FROM {with_index of averaged}
