-- The costs table with the winning corrections applied.
WITH sites AS (SELECT lower(address) AS site, count(*) AS n, min(id) AS id FROM jobs GROUP BY 1),
people AS (
    SELECT lower(first_name || ' ' || surname) AS person, count(*) AS n, min(id) AS id FROM workers
        GROUP BY 1
),
matched AS (
    SELECT DISTINCT seq, kind, amount,
        coalesce(s.n, 0) AS job_matches,
        CASE WHEN kind = 'wage' THEN coalesce(p.n, 0) END AS worker_matches,
        CASE WHEN s.n = 1 THEN s.id END AS job_id,
        CASE WHEN kind = 'wage' AND p.n = 1 THEN p.id END AS worker_id
    FROM pay_corrections
    LEFT JOIN sites s ON site = lower(address)
    LEFT JOIN people p ON person = lower(worker_name)
    WHERE kind IN ('cost', 'wage')
),
winners AS (
    SELECT seq, kind, job_id, worker_id, amount FROM matched
    QUALIFY seq = max(seq) OVER (PARTITION BY kind, job_id, worker_id)
)
SELECT id, c.job_id, CASE WHEN seq IS NULL THEN job_cost ELSE amount END AS job_cost,
    seq IS NOT NULL AS corrected
FROM costs c LEFT JOIN winners x ON kind = 'cost' AND x.job_id = c.job_id
