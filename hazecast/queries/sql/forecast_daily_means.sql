WITH entries AS (
    SELECT 'weather' AS feed, e.*, fetched_at FROM {weather_forecast_scan} e JOIN weather_forecasts USING (forecast_id)
    UNION ALL BY NAME
    SELECT 'pollution' AS feed, e.*, fetched_at
    FROM {pollution_forecast_scan} e JOIN pollution_forecasts USING (forecast_id)
)
SELECT feed, forecast_id, location_id, date, (date - fetched_at::DATE)::INT AS lead_days, count(*) AS entries,
    avg(COLUMNS(* EXCLUDE (feed, forecast_id, entry_no, location_id, dt, date, fetched_at)))
FROM entries WHERE dt IS NOT NULL GROUP BY ALL
