SELECT location_id, date,
    if(COLUMNS(* EXCLUDE (location_id, date))::TEXT LIKE '%nan', NULL, COLUMNS(* EXCLUDE (location_id, date)))
FROM daily_archive
