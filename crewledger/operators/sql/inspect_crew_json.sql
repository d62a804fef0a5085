-- JSON type, length and first string of each crew.
WITH parsed AS (SELECT DISTINCT request_id, crew, try_cast(crew AS JSON) AS doc FROM job_requests)
SELECT request_id,
    CASE
        WHEN crew IS NULL THEN NULL
        WHEN doc IS NULL THEN 'INVALID'
        WHEN json_type(doc) = 'VARCHAR' THEN 'STRING'
        WHEN json_type(doc) IN ('BIGINT', 'UBIGINT') THEN 'INTEGER'
        ELSE json_type(doc)
    END AS crew_type,
    CASE
        WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)::INTEGER
        WHEN json_type(doc) = 'OBJECT' THEN len(list_distinct(json_keys(doc)))::INTEGER
        WHEN doc IS NOT NULL THEN 1
    END AS crew_length,
    CASE WHEN json_type(doc, '$[0]') = 'VARCHAR' THEN doc ->> '$[0]' END AS first_entry
FROM parsed
