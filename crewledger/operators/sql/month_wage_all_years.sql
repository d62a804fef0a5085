-- Wages per worker and month name.
SELECT worker_id, monthname(job_date) AS month_name, sum(wage)::DECIMAL(18, 2) AS total_wage
FROM wages JOIN jobs j ON j.id = job_id
WHERE job_date IS NOT NULL
GROUP BY ALL
