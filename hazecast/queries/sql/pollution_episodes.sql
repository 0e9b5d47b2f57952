WITH high AS (
    SELECT *, lag(date) OVER (PARTITION BY location_id ORDER BY date) IS DISTINCT FROM date - 1 AS is_start
    FROM {daily_us_aqi} WHERE us_aqi > 150.5
), runs AS (
    SELECT *, max(date) FILTER (is_start) OVER (PARTITION BY location_id ORDER BY date) AS start_date FROM high
), peaks AS (SELECT *, max(us_aqi) OVER (PARTITION BY location_id, start_date) - us_aqi <= 1e-9 AS at_peak FROM runs)
SELECT location_id, start_date, max(date) AS end_date, count(*) AS episode_days, avg(us_aqi) AS mean_aqi,
    max(us_aqi) AS peak_aqi, min(date) FILTER (at_peak) AS peak_date,
    arg_min(main_pollutant, date) FILTER (at_peak) AS main_pollutant
FROM peaks GROUP BY location_id, start_date
