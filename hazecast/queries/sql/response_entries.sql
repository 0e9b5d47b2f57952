WITH answers AS (FROM $input)
SELECT response_id, location_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS entry_no
FROM (SELECT *, json_extract(document, '$.list[*]') AS entries FROM {response_documents of answers})
