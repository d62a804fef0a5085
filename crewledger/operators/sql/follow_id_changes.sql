-- The final id of each job and worker that takes at least one id change, found step by step.
WITH RECURSIVE moves (ledger_table, seq, from_id, to_id) AS (
    SELECT 'jobs', seq, job_id, new_job_id FROM row_edits
    WHERE edited_table = 'jobs' AND verb = 'rekey' AND new_job_id IS NOT NULL
    UNION SELECT 'workers', seq, worker_id, new_worker_id FROM row_edits
    WHERE edited_table = 'workers' AND verb = 'rekey' AND new_worker_id IS NOT NULL
),
walk (ledger_table, old_id, final_id, last_seq, hops) AS (
    SELECT ledger_table, id, id, NULL::BIGINT, 0
    FROM (SELECT 'jobs' AS ledger_table, id FROM jobs UNION ALL SELECT 'workers', id FROM workers)
    UNION ALL
    SELECT w.ledger_table, old_id, arg_min(to_id, seq), min(seq), hops + 1
    FROM walk w JOIN moves m ON m.ledger_table = w.ledger_table AND from_id = final_id
    WHERE last_seq IS NULL OR seq > last_seq
    GROUP BY w.ledger_table, old_id, hops
),
ends AS (FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY ledger_table, old_id))
SELECT ledger_table, old_id, final_id, hops,
    count(*) OVER (PARTITION BY ledger_table, final_id) > 1 AS clashes
FROM ends
QUALIFY hops > 0
