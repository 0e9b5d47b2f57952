WITH days AS (
    SELECT location_id, date, us_aqi, row_number() OVER (PARTITION BY location_id ORDER BY date) AS place
    FROM {archived_days}
)
SELECT d.location_id, lag, count(r.date) AS compared_rows, count(*) FILTER (r.date != d.date - lag) AS shifted_rows,
    count(r.date) FILTER (c.date IS NULL) AS absent_rows,
    avg(abs(r.us_aqi - c.us_aqi)) FILTER (r.date != d.date - lag) AS mean_abs_difference
FROM (SELECT *, unnest([1, 3, 7]) AS lag FROM days) d
LEFT JOIN days r ON r.location_id = d.location_id AND r.place = d.place - lag
LEFT JOIN days c ON c.location_id = d.location_id AND c.date = d.date - lag
GROUP BY ALL
