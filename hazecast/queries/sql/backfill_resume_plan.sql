SELECT location_id, feed, window_no, range_start, range_end, count(response_id) AS attempts,
    first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status
FROM {backfill_windows} LEFT JOIN {all_responses} USING (location_id, feed, range_start, range_end)
GROUP BY ALL HAVING count(document) = 0
