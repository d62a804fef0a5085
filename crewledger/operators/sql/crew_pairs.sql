-- Shared jobs of each two workers.
WITH crews AS (SELECT job, worker, count(*) OVER (PARTITION BY worker) AS workload FROM executants
    GROUP BY job, worker)
SELECT a.worker AS worker_a, b.worker AS worker_b, count(*) AS shared_jobs,
    count(*) / (a.workload + b.workload - count(*)) AS overlap
FROM crews a JOIN crews b ON a.job = b.job AND a.worker < b.worker
GROUP BY a.worker, b.worker, a.workload, b.workload
