WITH elements AS (
    SELECT 'weather' AS feed, response_id, dt + temp + humidity + wind_speed IS NULL AS has_gap
    FROM {weather_history_scan}
    UNION ALL
    SELECT 'pollution', response_id, dt + aqi + co + no2 + o3 + so2 + pm2_5 + pm10 + nh3 IS NULL
    FROM {pollution_history_scan}
)
SELECT feed, response_id, location_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN document IS NULL THEN 'malformed'
         WHEN total IS NULL THEN 'empty' WHEN gaps > 0 THEN 'incomplete' ELSE 'ok' END AS verdict,
    coalesce(total, 0) AS entries, coalesce(gaps, 0) AS incomplete_entries
FROM {all_responses} LEFT JOIN (
    SELECT feed, response_id, count(*) AS total, count(*) FILTER (has_gap) AS gaps FROM elements GROUP BY ALL
) USING (feed, response_id)
