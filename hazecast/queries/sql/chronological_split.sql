SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY date) - 1 AS row_no,
    CASE WHEN row_number() OVER (PARTITION BY location_id ORDER BY date DESC)
        <= (count(*) OVER (PARTITION BY location_id) + 4) // 5 THEN 'holdout' ELSE 'train' END AS split
FROM {feature_table_load}
