SELECT response_id, entry_no, location_id,
    CASE WHEN json_type(entry, '$.dt') IN ('BIGINT', 'UBIGINT') THEN (entry ->> '$.dt')::BIGINT END AS dt,
    CASE WHEN json_type(entry, '$.main.aqi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.main.aqi')::DOUBLE END AS aqi,
    CASE WHEN json_type(entry, '$.components.co') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.co')::DOUBLE END AS co,
    CASE WHEN json_type(entry, '$.components.no2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.no2')::DOUBLE END AS no2,
    CASE WHEN json_type(entry, '$.components.o3') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.o3')::DOUBLE END AS o3,
    CASE WHEN json_type(entry, '$.components.so2') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.so2')::DOUBLE END AS so2,
    CASE WHEN json_type(entry, '$.components.pm2_5') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.pm2_5')::DOUBLE END AS pm2_5,
    CASE WHEN json_type(entry, '$.components.pm10') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.pm10')::DOUBLE END AS pm10,
    CASE WHEN json_type(entry, '$.components.nh3') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (entry ->> '$.components.nh3')::DOUBLE END AS nh3
FROM {response_entries of pollution_responses}
