-- Net pay, billed pay and tax per worker and year.
SELECT worker_id, pay_year, count(wage_month) AS paid_months,
    sum(wage_month)::DECIMAL(18, 2) AS net_total,
    sum(ceil(wage_month * 100 / 94)::DECIMAL(18, 2))::DECIMAL(18, 2) AS gross_total,
    (gross_total - net_total)::DECIMAL(18, 2) AS tax_total
FROM monthly_wage
WHERE worker_id IS NOT NULL AND pay_year IS NOT NULL
GROUP BY worker_id, pay_year
