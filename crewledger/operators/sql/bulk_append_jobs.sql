-- The verdict on each insert into jobs, and the new row.
WITH used_ids AS (
    SELECT id FROM jobs
    UNION SELECT job_id FROM expendables UNION SELECT job FROM executants
    UNION SELECT job_id FROM costs UNION SELECT job_id FROM wages
),
inserts AS (
    SELECT DISTINCT seq, type_id,
        CASE WHEN list_contains(given, 'job_date') THEN job_date END AS typed,
        CASE WHEN list_contains(given, 'address') THEN address END AS address,
        CASE WHEN list_contains(given, 'job_comment') THEN job_comment END AS job_comment,
        CASE WHEN list_contains(given, 'is_paid') THEN is_paid ELSE false END AS is_paid,
        CASE WHEN regexp_full_match(typed, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(typed AS DATE) END AS on_day
    FROM row_edits WHERE edited_table = 'jobs' AND verb = 'insert'
),
checked AS (
    SELECT *, CASE
        WHEN typed IS NOT NULL AND on_day IS NULL THEN '22007'
        WHEN length(address) > 100 OR length(job_comment) > 255 THEN '22001'
        WHEN NOT EXISTS (FROM job_types t WHERE t.id = i.type_id) THEN '23000'
        WHEN EXISTS (
            FROM jobs j WHERE j.job_date = on_day AND lower(j.address) = lower(i.address)
                AND j.type_id = i.type_id
        ) THEN '23000'
    END AS fault
    FROM inserts i
),
accepted AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM used_ids) + row_number() OVER (ORDER BY seq) AS job_id
    FROM (
        FROM checked WHERE fault IS NULL
        QUALIFY on_day IS NULL OR address IS NULL OR seq = min(seq)
            OVER (PARTITION BY on_day, lower(address), type_id)
    )
)
SELECT seq, CASE WHEN job_id IS NULL THEN coalesce(c.fault, '23000')
    ELSE 'NO ERROR' END AS error_code,
    job_id, a.on_day AS job_date, a.address, a.type_id, a.is_paid
FROM checked c LEFT JOIN accepted a USING (seq)
