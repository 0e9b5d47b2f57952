SELECT location_id, date, row_number() OVER (PARTITION BY location_id ORDER BY date) - 1 AS row_no,
    count(*) OVER (PARTITION BY location_id) AS total_rows, * EXCLUDE (location_id, date)
FROM {archived_days}
QUALIFY row_no < 5 OR total_rows - row_no <= 5
