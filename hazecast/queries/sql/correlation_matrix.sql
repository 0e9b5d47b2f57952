WITH series AS {series_values}, both_present AS (
    SELECT a.measure AS column_a, b.measure AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM series a JOIN series b USING (location_id, date)
)
SELECT column_a, column_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM both_present GROUP BY ALL
