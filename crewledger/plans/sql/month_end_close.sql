-- The open months of every worker once all jobs are priced and split.
WITH crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM executants GROUP BY 1),
all_costs AS (
    SELECT job_id, job_cost FROM costs
    UNION ALL
    SELECT job_id, try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN tariff
        WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN tariff
        WHEN type_id = 3 THEN tariff * camera
    END AS DECIMAL(11, 2))
    FROM expendables JOIN jobs j ON j.id = job_id LEFT JOIN job_types t ON t.id = type_id
    WHERE job_id NOT IN (SELECT job_id FROM costs)
),
all_wages AS (
    SELECT worker_id, job_id, wage FROM wages
    UNION ALL
    SELECT worker, job_id, (round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2)
    FROM all_costs JOIN crew_sizes USING (job_id) JOIN executants ON job = job_id
    WHERE job_id NOT IN (SELECT job_id FROM wages)
),
months AS (
    SELECT worker_id, year(job_date)::INTEGER AS pay_year, lower(monthname(job_date)) AS pay_month,
        sum(wage)::DECIMAL(18, 2) AS wage_month,
            ceil(sum(wage) * 100 / 94)::DECIMAL(18, 2) AS wage_for_bill,
        count(*) - count(wage) AS unset_wages
    FROM all_wages JOIN jobs j ON j.id = job_id WHERE job_date IS NOT NULL GROUP BY ALL
)
SELECT * FROM months n
WHERE NOT EXISTS (
    FROM monthly_wage m
        WHERE m.worker_id = n.worker_id AND m.pay_year = n.pay_year
        AND lower(m.pay_month) = n.pay_month
)
