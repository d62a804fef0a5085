-- The verdict on each new kind of work, once the unused ones that edits name have been deleted.
WITH remaining AS (
    FROM job_types t
    WHERE id IN (SELECT type_id FROM jobs) OR NOT EXISTS (
        FROM row_edits WHERE edited_table = 'job_types' AND verb = 'delete' AND type_id = t.id
    )
),
checked AS (
    SELECT DISTINCT seq, lower(type_name) AS label, tariff, CASE
        WHEN label NOT IN ('mount', 'demount', 'camera', 'registrator', 'other_mount',
            'other_demount') THEN '01000'
        WHEN length(type_comment) > 255 THEN '22001'
        WHEN label IS NULL OR label IN (SELECT lower(r.type_name) FROM remaining r) THEN '23000'
    END AS fault
    FROM type_inserts
),
accepted AS (
    SELECT *, row_number() OVER (ORDER BY seq)
        + greatest((SELECT max(id) FROM job_types), (SELECT max(type_id) FROM jobs), 0) AS type_id
    FROM (FROM checked WHERE fault IS NULL QUALIFY seq = min(seq) OVER (PARTITION BY label))
)
SELECT seq, CASE WHEN type_id IS NULL THEN coalesce(c.fault, '23000')
    ELSE 'NO ERROR' END AS error_code,
    type_id, a.label AS type_name, a.tariff
FROM checked c LEFT JOIN accepted a USING (seq)
