WITH days AS (
    SELECT *, date_trunc('month', date)::DATE AS month_start,
        max(us_aqi) OVER (PARTITION BY location_id, date_trunc('month', date)) AS peak
    FROM {daily_us_aqi}
)
SELECT location_id, month_start, count(*) AS day_rows, count(us_aqi) AS indexed_days, avg(us_aqi) AS mean_aqi,
    min(us_aqi) AS min_aqi, max(us_aqi) AS max_aqi, min(date) FILTER (peak - us_aqi <= 1e-9) AS peak_date
FROM days GROUP BY ALL
