SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS document
FROM $input
