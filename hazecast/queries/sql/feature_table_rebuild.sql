WITH corrected AS (SELECT * EXCLUDE (upload_id) FROM {daily_archive_upsert}), merged AS MATERIALIZED (
    FROM (
        SELECT *, 1 AS preference FROM {with_index of corrected}
        UNION ALL SELECT * EXCLUDE (pairs), 2 FROM {daily_means}
        UNION ALL SELECT * EXCLUDE (pairs), 3 FROM {backfilled_means}
    ) WHERE date < '2026-03-05' QUALIFY preference = min(preference) OVER (PARTITION BY location_id, date)
), mended AS MATERIALIZED (
    SELECT m.* REPLACE (i.pm2_5 AS pm2_5, i.pm10 AS pm10)
    FROM merged m JOIN {interpolated_particles of merged} i USING (location_id, date)
)
FROM (FROM {row_lags of mended} JOIN {means_of_seven_rows of mended} USING (location_id, date))
WHERE COLUMNS(*) IS NOT NULL
