SELECT location_id, dt,
    if(COLUMNS(* EXCLUDE (location_id, dt, fetched_at))::TEXT LIKE '%nan',
        NULL, COLUMNS(* EXCLUDE (location_id, dt, fetched_at))),
    fetched_at, make_timestamp(dt * 1000000)::DATE AS date, fetched_at >= date + INTERVAL 30 HOUR AS is_late
FROM $input
