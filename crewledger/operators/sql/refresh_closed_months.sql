-- Closed months whose stored pay is not the sum of their wages.
WITH earned AS (
    SELECT worker_id, year(job_date) AS pay_year, lower(monthname(job_date)) AS month_key,
        sum(wage)::DECIMAL(18, 2) AS net
    FROM wages w JOIN jobs j ON j.id = w.job_id GROUP BY ALL
)
SELECT id, m.worker_id, m.pay_year, pay_month, wage_month AS old_net, net AS new_net,
    ceil(net * 100 / 94)::DECIMAL(18, 2) AS new_gross,
    (coalesce(net, 0) - coalesce(wage_month, 0))::DECIMAL(18, 2) AS back_pay
FROM monthly_wage m
LEFT JOIN earned e ON e.worker_id = m.worker_id AND e.pay_year = m.pay_year
    AND month_key = lower(pay_month)
WHERE wage_month IS DISTINCT FROM net
