-- Every row that goes with the deleted workers.
SELECT * FROM (
    SELECT 'workers' AS ledger_table, id AS row_id, id AS worker_id, NULL::DECIMAL(11, 2) AS amount
        FROM workers
    UNION ALL SELECT 'executants', id, worker, NULL FROM executants
    UNION ALL SELECT 'wages', id, worker_id, wage FROM wages
    UNION ALL SELECT 'monthly_wage', id, worker_id, wage_month FROM monthly_wage
)
WHERE worker_id IN (SELECT id FROM workers)
    AND worker_id IN (SELECT worker_id FROM row_edits
        WHERE edited_table = 'workers' AND verb = 'delete')
