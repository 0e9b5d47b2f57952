WITH flagged AS (
    SELECT location_id, date, pm2_5, pm10, row_number() OVER (PARTITION BY location_id ORDER BY date) AS place,
        EXISTS (FROM masked_days m WHERE m.location_id = a.location_id AND m.date = a.date) AS is_masked
    FROM $input a
), points AS (FROM flagged UNPIVOT INCLUDE NULLS (value FOR measure IN (pm2_5, pm10))),
known AS (FROM points WHERE value IS NOT NULL AND NOT is_masked),
filled AS (
    SELECT p.location_id, p.date, p.is_masked, p.measure,
        CASE WHEN b.place > a.place THEN a.value + (b.value - a.value) * (p.place - a.place) / (b.place - a.place)
             ELSE a.value END AS value
    FROM points p
    ASOF LEFT JOIN known a ON a.location_id = p.location_id AND a.measure = p.measure AND a.place <= p.place
    ASOF LEFT JOIN known b ON b.location_id = p.location_id AND b.measure = p.measure AND b.place >= p.place
)
SELECT location_id, date, is_masked,
    max(value) FILTER (measure = 'pm2_5') AS pm2_5, max(value) FILTER (measure = 'pm10') AS pm10
FROM filled GROUP BY ALL
