-- Inserts whose natural key is stored or was sent before. A key with a null part is null.
WITH sent AS (
    SELECT DISTINCT seq, edited_table, CASE edited_table
        WHEN 'jobs' THEN type_id || ':' || length(job_date) || ':'
            || CASE WHEN list_contains(given, 'job_date') THEN job_date END
            || lower(CASE WHEN list_contains(given, 'address') THEN address END)
        WHEN 'workers' THEN (CASE WHEN list_contains(given, 'phone') THEN phone END)::VARCHAR
        WHEN 'expendables' THEN job_id::VARCHAR
        WHEN 'executants' THEN job_id || ':' || worker_id
    END AS natural_key
    FROM row_edits WHERE verb = 'insert'
),
stored_keys (edited_table, natural_key, stored_id) AS (
    SELECT 'jobs', type_id || ':10:' || strftime(job_date, '%Y-%m-%d') || lower(address), min(id)
        FROM jobs GROUP BY 2
    UNION ALL SELECT 'workers', phone::VARCHAR, min(id) FROM workers GROUP BY 2
    UNION ALL SELECT 'expendables', job_id::VARCHAR, min(id) FROM expendables GROUP BY 2
    UNION ALL SELECT 'executants', job || ':' || worker, min(id) FROM executants GROUP BY 2
)
SELECT seq, edited_table, stored_id,
    nullif(min(seq) OVER (PARTITION BY edited_table, natural_key), seq) AS first_seq
FROM sent LEFT JOIN stored_keys USING (edited_table, natural_key)
WHERE natural_key IS NOT NULL
QUALIFY stored_id IS NOT NULL OR first_seq IS NOT NULL
