-- The wages of worker 1 in January 2021.
SELECT sum(wage)::DECIMAL(18, 2) AS total_wage, 1::BIGINT AS worker_id
FROM wages
WHERE wages.worker_id = 1
    AND job_id IN (SELECT id FROM jobs
        WHERE job_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31')
