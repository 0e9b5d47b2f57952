SELECT feed, location_id, count(*) AS readings, count(*) FILTER (is_late) AS late_readings,
    floor(max(epoch_us(fetched_at) - dt * 1000000) / 1000000)::BIGINT AS max_delay_seconds, max(dt) AS last_dt,
    max(date) < '2026-03-05' AS is_silent
FROM {deliveries} GROUP BY ALL
