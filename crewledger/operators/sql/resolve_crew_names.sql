-- Each element of each crew list with the workers that it matches.
WITH names AS (
    SELECT first_name || ' ' || surname AS full_name, count(*) AS matches, min(id) AS worker_id
    FROM workers GROUP BY 1
),
requests AS (
    SELECT *, CASE WHEN json_type(try_cast(crew AS JSON)) = 'ARRAY'
        THEN json_extract(crew, '$[*]') END AS elements
    FROM (SELECT DISTINCT * FROM job_requests)
),
entries AS (
    SELECT * EXCLUDE (element),
        CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS full_name
    FROM (
        SELECT request_id, unnest(elements) AS element,
            (generate_subscripts(elements, 1) - 1)::INTEGER AS pos
        FROM requests
    )
)
SELECT request_id, pos, full_name, coalesce(matches, 0) AS match_count,
    CASE WHEN matches = 1 THEN worker_id END AS worker_id,
    full_name IS NOT NULL AND pos > min(pos) OVER (PARTITION BY request_id, full_name) AS is_repeat
FROM entries LEFT JOIN names USING (full_name)
