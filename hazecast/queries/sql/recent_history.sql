SELECT * EXCLUDE (source), row_number() OVER (PARTITION BY location_id ORDER BY date DESC)::INT AS recency
FROM {combined_daily_history}
WHERE date BETWEEN '2026-02-24' AND '2026-03-04' AND COLUMNS(*) IS NOT NULL
