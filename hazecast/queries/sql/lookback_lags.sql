WITH looking_back AS (
    SELECT *, (
        SELECT list(e ORDER BY e.date DESC) FROM $input e
        WHERE e.location_id = d.location_id AND e.date BETWEEN d.date - 9 AND d.date - 1
    ) AS earlier
    FROM $input d
), shifted AS (SELECT *, earlier[1] AS lag1, earlier[3] AS lag3, earlier[7] AS lag7 FROM looking_back)
SELECT * FROM {feature_columns of shifted}
