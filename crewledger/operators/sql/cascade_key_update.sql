-- Every cell that the accepted id changes reach.
WITH cells (ledger_table, row_id, id_column, parent, old_id) AS (
    SELECT 'jobs', id, 'id', 'jobs', id FROM jobs
    UNION ALL SELECT 'workers', id, 'id', 'workers', id FROM workers
    UNION ALL SELECT 'job_types', id, 'id', 'job_types', id FROM job_types
    UNION ALL SELECT 'jobs', id, 'type_id', 'job_types', type_id FROM jobs
    UNION ALL SELECT 'expendables', id, 'job_id', 'jobs', job_id FROM expendables
    UNION ALL SELECT 'costs', id, 'job_id', 'jobs', job_id FROM costs
    UNION ALL SELECT 'wages', id, 'job_id', 'jobs', job_id FROM wages
    UNION ALL SELECT 'executants', id, 'job', 'jobs', job FROM executants
    UNION ALL SELECT 'wages', id, 'worker_id', 'workers', worker_id FROM wages
    UNION ALL SELECT 'monthly_wage', id, 'worker_id', 'workers', worker_id FROM monthly_wage
    UNION ALL SELECT 'executants', id, 'worker', 'workers', worker FROM executants
),
stored_ids AS (SELECT parent, old_id AS id FROM cells WHERE id_column = 'id'),
edits AS (
    SELECT DISTINCT seq, edited_table AS parent,
        CASE edited_table WHEN 'jobs' THEN job_id WHEN 'workers' THEN worker_id
            ELSE type_id END AS old_id,
        CASE edited_table WHEN 'jobs' THEN new_job_id WHEN 'workers' THEN new_worker_id
            ELSE new_type_id END AS new_id
    FROM row_edits WHERE verb = 'rekey'
),
first_per_old AS (
    FROM edits e
    WHERE new_id IS NOT NULL
        AND EXISTS (FROM stored_ids s WHERE s.parent = e.parent AND s.id = e.old_id)
        AND NOT EXISTS (FROM stored_ids s WHERE s.parent = e.parent AND s.id = e.new_id)
    QUALIFY seq = min(seq) OVER (PARTITION BY parent, old_id)
),
changes AS (FROM first_per_old QUALIFY seq = min(seq) OVER (PARTITION BY parent, new_id))
SELECT ledger_table, row_id, id_column, old_id, new_id FROM cells
    JOIN changes USING (parent, old_id)
