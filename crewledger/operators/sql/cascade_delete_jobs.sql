-- Every row that goes with the deleted jobs.
SELECT * FROM (
    SELECT 'jobs' AS ledger_table, id AS row_id, id AS job_id, NULL::DECIMAL(11, 2) AS amount
        FROM jobs
    UNION ALL SELECT 'expendables', id, job_id, NULL FROM expendables
    UNION ALL SELECT 'costs', id, job_id, job_cost FROM costs
    UNION ALL SELECT 'executants', id, job, NULL FROM executants
    UNION ALL SELECT 'wages', id, job_id, wage FROM wages
)
WHERE job_id IN (SELECT id FROM jobs)
    AND job_id IN (SELECT job_id FROM row_edits WHERE edited_table = 'jobs' AND verb = 'delete')
