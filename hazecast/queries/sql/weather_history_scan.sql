SELECT response_id, entry_no, location_id,
    CASE WHEN json_type(entry, '$.dt') IN ('BIGINT', 'UBIGINT') THEN (entry ->> '$.dt')::BIGINT END AS dt,
    CASE WHEN json_type(entry, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.main.temp')::DOUBLE END AS temp,
    CASE WHEN json_type(entry, '$.main.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.main.humidity')::DOUBLE END AS humidity,
    CASE WHEN json_type(entry, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.wind.speed')::DOUBLE END AS wind_speed
FROM {response_entries of weather_responses}
