-- Unset costs and wages per job, before and after the corrections.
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
),
cost_gaps AS (
    SELECT c.job_id, job_cost IS NULL AS unset_before,
        (CASE WHEN seq IS NULL THEN job_cost ELSE amount END) IS NULL AS unset_after
    FROM costs c LEFT JOIN winners x ON kind = 'cost' AND x.job_id = c.job_id
),
wage_gaps AS (
    SELECT job_id, count(*) - count(wage) AS unset_before,
        count(*) - count(CASE WHEN seq IS NULL THEN wage ELSE amount END) AS unset_after
    FROM wages LEFT JOIN winners USING (job_id, worker_id) GROUP BY 1
)
SELECT j.id AS job_id, job_date, address,
    coalesce(c.unset_before, false) AS cost_missing_before,
        coalesce(c.unset_after, false) AS cost_missing_after,
    coalesce(w.unset_before, 0) AS wages_missing_before,
        coalesce(w.unset_after, 0) AS wages_missing_after
FROM jobs j LEFT JOIN cost_gaps c ON c.job_id = j.id LEFT JOIN wage_gaps w ON w.job_id = j.id
WHERE c.unset_before OR c.unset_after OR w.unset_before + w.unset_after > 0
