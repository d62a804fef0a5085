-- Cost and wages of each job that has materials but neither.
WITH crews AS (SELECT DISTINCT job, worker FROM executants),
crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM crews GROUP BY 1),
first_materials AS (FROM expendables QUALIFY id = min(id) OVER (PARTITION BY job_id)),
priced AS (
    SELECT job_id, try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN tariff
        WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN tariff
        WHEN type_id = 3 THEN tariff * camera
    END AS DECIMAL(11, 2)) AS job_cost
    FROM first_materials e JOIN jobs j ON j.id = e.job_id LEFT JOIN job_types t ON t.id = j.type_id
    WHERE job_id NOT IN (SELECT job_id FROM costs) AND job_id NOT IN (SELECT job_id FROM wages)
)
SELECT job_id, worker AS worker_id, job_cost,
    (round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2) AS wage
FROM priced LEFT JOIN crew_sizes USING (job_id) LEFT JOIN crews ON job = job_id
