-- Each worker's team, found by following links until nobody new is reached.
WITH RECURSIVE crews AS (
    SELECT job, worker, count(*) OVER (PARTITION BY worker) AS workload
    FROM executants WHERE worker IN (SELECT id FROM workers) GROUP BY job, worker
),
links AS (
    SELECT a.worker, b.worker AS partner
    FROM crews a JOIN crews b ON a.job = b.job AND a.worker <> b.worker
    GROUP BY a.worker, b.worker, a.workload, b.workload
    HAVING count(*) >= 3 AND 10 * count(*) >= greatest(a.workload, b.workload)
),
reached (worker_id, worker) AS (
    SELECT id, id FROM workers
    UNION SELECT worker_id, partner FROM reached JOIN links USING (worker)
)
SELECT worker_id, min(worker) AS team_id, count(*) AS team_size FROM reached GROUP BY 1
