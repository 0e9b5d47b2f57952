WITH so_far AS (SELECT * EXCLUDE (pairs) FROM {daily_means} WHERE date = '2026-03-05'),
latest AS (FROM {live_history} QUALIFY date = max(date) OVER (PARTITION BY location_id))
SELECT *, false AS is_carried FROM so_far
UNION ALL
SELECT * REPLACE (DATE '2026-03-05' AS date), true FROM latest ANTI JOIN so_far USING (location_id)
