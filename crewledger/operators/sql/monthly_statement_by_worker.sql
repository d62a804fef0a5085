-- Stored pay per closed month, with the worker's own jobs.
WITH counts AS (
    SELECT worker, year(job_date) AS job_year, lower(monthname(job_date)) AS month_key,
        count(*) AS job_count
    FROM executants JOIN jobs j ON j.id = job GROUP BY ALL
)
SELECT m.id AS payroll_id, pay_month || ' ' || pay_year AS month_year,
    first_name || ' ' || surname AS worker_name,
    wage_month AS net_wage, ceil(wage_month * 100 / 94)::DECIMAL(18, 2) AS gross_wage, job_count
FROM monthly_wage m JOIN workers w ON w.id = worker_id
JOIN counts ON worker = worker_id AND job_year = pay_year AND month_key = lower(pay_month)
