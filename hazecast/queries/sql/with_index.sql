WITH source_days AS (FROM $input)
SELECT * FROM source_days JOIN (
    SELECT location_id, date, max(sub_index) AS us_aqi FROM {sub_indexes of source_days} GROUP BY ALL
) USING (location_id, date)
