-- The changes to the wages of each job whose payees are not its crew.
WITH crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM executants GROUP BY 1),
people AS (
    SELECT coalesce(job_id, job) AS job_id, coalesce(worker_id, worker) AS worker_id,
        wage AS old_wage,
        w.id IS NOT NULL AS paid, x.id IS NOT NULL AS in_crew
    FROM wages w FULL JOIN executants x ON job = job_id AND worker = worker_id
),
shares AS (
    SELECT *, CASE WHEN in_crew
        THEN (round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2) END AS new_wage
    FROM people JOIN costs USING (job_id) LEFT JOIN crew_sizes USING (job_id)
    WHERE job_id IN (SELECT job_id FROM wages)
        AND job_id IN (SELECT job_id FROM people WHERE paid <> in_crew)
)
SELECT job_id, worker_id,
    CASE
        WHEN NOT paid THEN 'insert'
        WHEN NOT in_crew THEN 'delete'
        WHEN old_wage IS NOT DISTINCT FROM new_wage THEN 'keep'
        ELSE 'update'
    END AS change_kind,
    old_wage, new_wage
FROM shares
