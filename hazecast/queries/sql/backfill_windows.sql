WITH wanted AS (FROM locations WHERE backfill_start < backfill_end)
SELECT location_id, 'weather' AS feed, ((range_start - backfill_start) // 604801)::INT AS window_no, range_start,
    least(range_start + 604800, backfill_end) AS range_end
FROM (SELECT *, unnest(range(backfill_start, backfill_end, 604801)) AS range_start FROM wanted)
UNION ALL
SELECT location_id, 'pollution', 0, backfill_start, backfill_end FROM wanted
