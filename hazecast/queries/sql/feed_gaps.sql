WITH covered AS (SELECT DISTINCT feed, location_id, floor(dt / 3600)::BIGINT AS hour FROM {deliveries})
SELECT feed, location_id, (hour + 1) * 3600 AS range_start, next_hour * 3600 - 1 AS range_end,
    next_hour - hour - 1 AS missing_hours
FROM (SELECT *, lead(hour) OVER (PARTITION BY feed, location_id ORDER BY hour) AS next_hour FROM covered)
WHERE missing_hours > 0
