-- The payroll entries that get stored, with their net and gross pay.
WITH names AS (
    SELECT first_name || ' ' || surname AS full_name, count(*) AS matches, min(id) AS worker_id
    FROM workers GROUP BY 1
),
payroll_calls AS (
    SELECT *, CASE WHEN json_type(try_cast(worker_names AS JSON)) = 'ARRAY'
        THEN json_extract(worker_names, '$[*]') END AS elements,
        CASE
            WHEN worker_names IS NOT NULL AND elements IS NULL THEN '22032'
            WHEN length(pay_month) > 15 THEN '22001'
            WHEN pay_year NOT BETWEEN 0 AND 65535 THEN '22003'
        END AS fault
    FROM (SELECT DISTINCT * FROM payroll_requests)
),
listed AS (
    SELECT * EXCLUDE (element),
        CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS full_name
    FROM (
        SELECT request_id, unnest(elements) AS element,
            (generate_subscripts(elements, 1) - 1)::INTEGER AS pos
        FROM payroll_calls WHERE fault IS NULL
    )
),
payees AS (
    SELECT request_id, pos, pay_year, pay_month, worker_id, CASE
        WHEN matches > 1 THEN 'ambiguous'
        WHEN worker_id IS NULL OR pay_year IS NULL OR pay_month IS NULL THEN 'stored'
        WHEN EXISTS (
            FROM monthly_wage m
            WHERE m.worker_id = n.worker_id AND m.pay_year = c.pay_year
                AND lower(m.pay_month) = lower(c.pay_month)
        ) THEN 'duplicate'
        WHEN row_number()
            OVER (PARTITION BY full_name, pay_year, lower(pay_month) ORDER BY request_id, pos) > 1
            THEN 'duplicate'
        ELSE 'stored'
    END AS fate
    FROM payroll_calls c JOIN listed USING (request_id) LEFT JOIN names n USING (full_name)
),
earned AS (
    SELECT worker_id, year(job_date) AS pay_year, lower(monthname(job_date)) AS month_key,
        sum(wage)::DECIMAL(18, 2) AS net
    FROM wages w JOIN jobs j ON j.id = w.job_id GROUP BY ALL
)
SELECT request_id, pos, p.pay_year, pay_month, p.worker_id, net AS wage_month,
    ceil(net * 100 / 94)::DECIMAL(18, 2) AS wage_for_bill
FROM payees p
LEFT JOIN earned e ON e.worker_id = p.worker_id AND e.pay_year = p.pay_year
    AND month_key = lower(pay_month)
WHERE fate = 'stored'
