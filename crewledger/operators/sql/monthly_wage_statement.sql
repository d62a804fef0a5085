-- Stored pay per closed month, with the jobs of everybody who shares the worker's first name.
WITH counts AS (
    SELECT lower(first_name) AS name_key, year(job_date) AS job_year,
        lower(monthname(job_date)) AS month_key,
        count(*) AS job_count
    FROM executants JOIN jobs j ON j.id = job JOIN workers w ON w.id = worker GROUP BY ALL
)
SELECT pay_month || ' ' || pay_year AS month_year, first_name || ' ' || surname AS worker_name,
    wage_month AS net_wage, ceil(wage_month * 100 / 94)::DECIMAL(18, 2) AS gross_wage, job_count
FROM monthly_wage JOIN workers w ON w.id = worker_id
JOIN counts ON name_key = lower(first_name) AND job_year = pay_year AND month_key = lower(pay_month)
