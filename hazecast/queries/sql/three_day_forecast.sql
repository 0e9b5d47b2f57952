WITH models AS {served_model}, around_today AS (
    SELECT *, DATE '2026-03-05' AS origin_date FROM (
        FROM {live_history}
        UNION ALL SELECT * EXCLUDE (is_carried) FROM {today_estimate}
        UNION ALL FROM {future_inputs} WHERE date > '2026-03-05'
    )
)
SELECT location_id, horizon, date, strftime(date, '%A, %b %d') AS day_label, predicted_aqi, status,
    (SELECT version FROM models) AS version
FROM {three_steps of around_today}
