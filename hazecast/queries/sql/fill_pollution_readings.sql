WITH merged AS (SELECT * EXCLUDE (deliveries) FROM {latest_readings_merge}), completed AS (
    SELECT location_id, dt,
        coalesce(
            last_value(COLUMNS(* EXCLUDE (location_id, dt)) IGNORE NULLS) OVER earlier,
            last_value(COLUMNS(* EXCLUDE (location_id, dt)) IGNORE NULLS) OVER later
        ),
        list_count([aqi, co, no2, o3, so2, pm2_5, pm10, nh3]) AS given
    FROM merged
    WINDOW earlier AS (PARTITION BY location_id ORDER BY dt), later AS (PARTITION BY location_id ORDER BY dt DESC)
)
SELECT * EXCLUDE (given), (list_count([aqi, co, no2, o3, so2, pm2_5, pm10, nh3]) - given)::INT AS filled FROM completed
