WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM landed_lines
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(doc, '$.fetch_no'), '') NOT IN ('BIGINT', 'UBIGINT')
          OR try_cast(doc ->> '$.fetch_no' AS BIGINT) IS NULL
          OR json_type(doc, '$.items') NOT IN ('NULL', 'ARRAY') THEN 'invalid'
        WHEN json_type(doc, '$.error') <> 'NULL' THEN 'failed'
        ELSE 'ok' END AS status,
        status IN ('ok', 'failed') AS loads
    FROM parsed
)
SELECT line_no, endpoint, status,
       if(loads, try_cast(doc ->> '$.fetch_no' AS BIGINT), NULL) AS fetch_no,
       if(loads, doc ->> if(endpoint = 'search', '$.query', '$.video_id'), NULL) AS subject,
       if(loads, coalesce(json_array_length(doc, '$.items'), 0), NULL)::INT AS item_count
FROM judged
