WITH series AS (
    SELECT location_id, row_number() OVER (w ORDER BY date) AS place, us_aqi - avg(us_aqi) OVER w AS z,
        count(*) OVER w AS n, min(us_aqi) OVER w < max(us_aqi) OVER w AS varies
    FROM {daily_us_aqi} WHERE us_aqi IS NOT NULL WINDOW w AS (PARTITION BY location_id)
), sums AS (
    SELECT a.location_id, (a.place - b.place)::INT AS lag, a.n, sum(a.z * b.z) FILTER (a.varies) AS total
    FROM series a JOIN series b ON a.location_id = b.location_id AND a.place - b.place BETWEEN 0 AND 14
    GROUP BY ALL
), ratios AS (
    SELECT location_id, lag, n, total / first(total) OVER (PARTITION BY location_id ORDER BY lag) AS acf FROM sums
)
SELECT *, CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0 ELSE 1.959964 * sqrt((1 + 2 * (
    SELECT coalesce(sum(e.acf * e.acf), 0) FROM ratios e
    WHERE e.location_id = r.location_id AND e.lag BETWEEN 1 AND r.lag - 1
)) / n) END AS band
FROM ratios r
