WITH both_present AS (
    SELECT location_id, measure, value + 0 * us_aqi AS x, us_aqi + 0 * value AS y
    FROM {series_values} JOIN {daily_us_aqi} USING (location_id, date)
)
SELECT location_id, measure, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    row_number() OVER (PARTITION BY location_id ORDER BY round(correlation, 9), measure)::INT AS correlation_rank
FROM both_present GROUP BY location_id, measure
