WITH days AS (
    SELECT *, 'archive' AS source FROM {archived_days}
    UNION ALL
    SELECT * EXCLUDE (pairs), 'hourly' FROM {daily_means} ANTI JOIN daily_archive USING (location_id, date)
)
SELECT f.*, source FROM {row_lags of days} f JOIN days USING (location_id, date)
