WITH merged AS {daily_archive_upsert}, days AS {with_index of merged}
SELECT f.*, CASE WHEN upload_id IS NULL THEN 'lagged' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS cause
FROM {row_lags of days} f JOIN merged USING (location_id, date)
LEFT JOIN (SELECT location_id, date, true AS was_stored FROM daily_archive) USING (location_id, date)
QUALIFY count(upload_id) OVER (PARTITION BY location_id ORDER BY date ROWS 7 PRECEDING) > 0
