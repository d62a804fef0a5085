-- Pay per worker in the months that aren't closed.
SELECT worker_id, date_trunc('month', job_date)::DATE AS month_start, count(*) AS wage_rows,
    sum(wage)::DECIMAL(18, 2) AS net_wage, ceil(sum(wage) * 100 / 94)::DECIMAL(18, 2) AS gross_wage
FROM wages w JOIN jobs j ON j.id = job_id
WHERE job_date IS NOT NULL AND NOT EXISTS (
    FROM monthly_wage m
    WHERE m.worker_id = w.worker_id AND pay_year = year(job_date)
        AND lower(pay_month) = lower(monthname(job_date))
)
GROUP BY ALL
