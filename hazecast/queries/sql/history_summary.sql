WITH past AS (FROM {combined_daily_history} WHERE date < '2026-03-05'),
complete AS (SELECT location_id, date, date AS complete_date FROM past WHERE COLUMNS(*) IS NOT NULL)
SELECT location_id, count(date) AS day_rows, count(complete_date) AS complete_rows, min(date) AS first_date,
    max(date) AS last_date, max(complete_date) AS last_complete_date,
    coalesce(last_date - first_date + 1 - day_rows, 0) AS missing_days,
    coalesce(last_date = '2026-03-04', false) AS is_current
FROM locations LEFT JOIN past USING (location_id) LEFT JOIN complete USING (location_id, date)
GROUP BY location_id
