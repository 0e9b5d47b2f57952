WITH counted AS (
    SELECT location_id, date, count(*) FILTER (feed = 'weather') AS w, count(*) FILTER (feed = 'pollution') AS p
    FROM {deliveries} GROUP BY ALL
), calendar AS (
    SELECT location_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM counted GROUP BY location_id
), shared AS (SELECT location_id, date, count(DISTINCT dt) AS m FROM {paired_readings} GROUP BY ALL)
SELECT location_id, date, coalesce(w, 0) AS weather_rows, coalesce(p, 0) AS pollution_rows,
    coalesce(m, 0) AS matched_times,
    CASE WHEN w IS NULL THEN 'no_data' WHEN w = 0 THEN 'no_weather' WHEN p = 0 THEN 'no_pollution'
         WHEN m IS NULL THEN 'no_match' ELSE 'ok' END AS status
FROM calendar LEFT JOIN counted USING (location_id, date) LEFT JOIN shared USING (location_id, date)
