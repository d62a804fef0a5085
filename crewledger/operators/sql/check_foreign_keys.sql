-- References, stored or pending, to rows that aren't stored.
WITH inserts AS (FROM row_edits WHERE verb = 'insert'),
refs (origin, ledger_table, row_key, bad_column, missing_id, parent) AS (
    SELECT 'stored', 'jobs', id, 'type_id', type_id, 'job_types' FROM jobs
    UNION SELECT 'stored', 'expendables', id, 'job_id', job_id, 'jobs' FROM expendables
    UNION SELECT 'stored', 'costs', id, 'job_id', job_id, 'jobs' FROM costs
    UNION SELECT 'stored', 'wages', id, 'job_id', job_id, 'jobs' FROM wages
    UNION SELECT 'stored', 'executants', id, 'job', job, 'jobs' FROM executants
    UNION SELECT 'stored', 'executants', id, 'worker', worker, 'workers' FROM executants
    UNION SELECT 'stored', 'wages', id, 'worker_id', worker_id, 'workers' FROM wages
    UNION SELECT 'stored', 'monthly_wage', id, 'worker_id', worker_id, 'workers' FROM monthly_wage
    UNION SELECT 'pending', edited_table, seq, 'type_id', type_id, 'job_types' FROM inserts
        WHERE edited_table = 'jobs'
    UNION SELECT 'pending', edited_table, seq, 'job_id', job_id, 'jobs' FROM inserts
        WHERE edited_table = 'expendables'
    UNION SELECT 'pending', edited_table, seq, 'job', job_id, 'jobs' FROM inserts
        WHERE edited_table = 'executants'
    UNION SELECT 'pending', edited_table, seq, 'worker', worker_id, 'workers' FROM inserts
        WHERE edited_table = 'executants'
),
stored_ids (parent, missing_id) AS (
    SELECT 'job_types', id FROM job_types
    UNION ALL SELECT 'jobs', id FROM jobs
    UNION ALL SELECT 'workers', id FROM workers
)
SELECT origin, ledger_table, row_key, bad_column, missing_id
FROM refs ANTI JOIN stored_ids USING (parent, missing_id)
WHERE missing_id IS NOT NULL
