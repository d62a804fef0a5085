-- Equal shares of each cost that has no wages. Dividing whole cents keeps the rounding exact.
WITH crews AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS crew_size
    FROM (SELECT DISTINCT job AS job_id, worker AS worker_id FROM executants)
),
first_costs AS (FROM costs QUALIFY id = min(id) OVER (PARTITION BY job_id))
SELECT job_id, worker_id, crew_size,
    (round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2) AS wage
FROM first_costs JOIN crews USING (job_id)
WHERE job_id NOT IN (SELECT job_id FROM wages)
