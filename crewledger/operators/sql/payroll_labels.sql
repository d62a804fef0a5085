-- Period and full name of each closed month.
SELECT m.id AS payroll_id, pay_year || ' ' || pay_month AS period_label,
    first_name || ' ' || surname AS worker_name
FROM monthly_wage m JOIN workers w ON w.id = worker_id
