-- Jobs that lack materials, a costs row, a crew or a crew member's wages row.
SELECT * FROM (
    SELECT j.id AS job_id, job_date,
        j.id IN (SELECT job_id FROM expendables) AS has_materials,
        j.id IN (SELECT job_id FROM costs) AS has_cost_row,
        (SELECT count(*) FROM executants WHERE job = j.id) AS crew_size,
        (
            SELECT count(*) FROM executants ANTI JOIN wages w ON w.job_id = job
                AND w.worker_id = worker
            WHERE job = j.id
        ) AS crew_without_wage
    FROM jobs j
)
WHERE NOT has_materials OR NOT has_cost_row OR crew_size = 0 OR crew_without_wage > 0
