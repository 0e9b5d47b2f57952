WITH paired AS (
    SELECT *, make_timestamp(dt * 1000000)::DATE AS date
    FROM {weather_history_scan} JOIN {pollution_history_scan} USING (location_id, dt)
)
SELECT * FROM {means_by_day of paired}
