WITH lines AS (
    SELECT upload_id, location_id, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM daily_uploads)
), typed AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
        [nullif(try_cast(field AS DOUBLE), 'NaN') FOR field IN fields[2:]] AS v,
        try_strptime(fields[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS plain,
        timezone('UTC', try_strptime(fields[1], '%Y-%m-%d %H:%M:%S%z')) AS shifted
    FROM lines WHERE line_no > 1
)
SELECT upload_id, line_no, location_id, coalesce(plain, shifted)::DATE AS date,
    v[1] AS temp, v[2] AS humidity, v[3] AS wind_speed, v[4] AS aqi, v[5] AS co, v[6] AS no2, v[7] AS o3, v[8] AS so2,
    v[9] AS pm2_5, v[10] AS pm10, v[11] AS nh3
FROM typed
WHERE len(fields) = 12 AND date IS NOT NULL
    AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d([+-]\d\d:\d\d)?)?')
    AND list_bool_and([regexp_full_match(field, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR field IN fields[2:]])
    AND list_bool_and([number IS NULL OR isfinite(number) FOR number IN v])
