SELECT location_id, date, last_dt, date = '2026-03-05' AS is_today, m.* EXCLUDE (location_id, date)
FROM (SELECT location_id, max(date) AS date, max(dt) AS last_dt FROM {paired_readings} GROUP BY location_id)
JOIN {daily_means} m USING (location_id, date)
