-- The outcome of deleting each named kind of work.
SELECT type_id, jobs_using,
    CASE
        WHEN type_id NOT IN (SELECT id FROM job_types) THEN 'not_found'
        WHEN jobs_using > 0 THEN 'refused'
        ELSE 'deleted'
    END AS outcome,
    CASE WHEN jobs_using > 0 AND type_id IN (SELECT id FROM job_types) THEN '23000'
        ELSE 'NO ERROR' END AS error_code
FROM (
    SELECT DISTINCT type_id, (SELECT count(*) FROM jobs j WHERE j.type_id = e.type_id) AS jobs_using
    FROM row_edits e WHERE edited_table = 'job_types' AND verb = 'delete' AND type_id IS NOT NULL
)
