-- The verdict on each insert into workers, its new id and whether its full name is shared.
WITH used_ids AS (
    SELECT id FROM workers UNION SELECT worker FROM executants
    UNION SELECT worker_id FROM wages UNION SELECT worker_id FROM monthly_wage
),
inserts AS (
    SELECT DISTINCT seq,
        CASE WHEN list_contains(given, 'first_name') THEN first_name END AS first_name,
        CASE WHEN list_contains(given, 'surname') THEN surname END AS surname,
        CASE WHEN list_contains(given, 'phone') THEN phone END AS phone
    FROM row_edits WHERE edited_table = 'workers' AND verb = 'insert'
),
checked AS (
    SELECT *, first_name || ' ' || surname AS full_name, CASE
        WHEN length(first_name) > 100 OR length(surname) > 100 THEN '22001'
        WHEN first_name IS NULL OR surname IS NULL OR phone IN (SELECT phone FROM workers)
            THEN '23000'
    END AS fault
    FROM inserts
),
accepted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM used_ids) + row_number()
        OVER (ORDER BY seq) AS worker_id,
        count(*) OVER (PARTITION BY full_name) > 1
            OR full_name IN (SELECT first_name || ' ' || surname FROM workers) AS name_shared
    FROM (FROM checked WHERE fault IS NULL
        QUALIFY phone IS NULL OR seq = min(seq) OVER (PARTITION BY phone))
)
SELECT seq, CASE WHEN worker_id IS NULL THEN coalesce(fault, '23000')
    ELSE 'NO ERROR' END AS error_code,
    worker_id, name_shared
FROM checked LEFT JOIN accepted USING (seq)
