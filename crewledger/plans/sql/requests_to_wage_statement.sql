-- The wage statement after new jobs, corrections and payroll requests, in that order.
WITH names AS (
    SELECT first_name || ' ' || surname AS full_name, count(*) AS matches, min(id) AS worker_id
    FROM workers GROUP BY 1
),
requests AS (
    SELECT *, CASE WHEN json_type(try_cast(crew AS JSON)) = 'ARRAY'
        THEN json_extract(crew, '$[*]') END AS elements
    FROM (SELECT DISTINCT * FROM job_requests)
),
entries AS (
    SELECT * EXCLUDE (element),
        CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS full_name
    FROM (
        SELECT request_id, unnest(elements) AS element,
            (generate_subscripts(elements, 1) - 1)::INTEGER AS pos
        FROM requests
    )
),
crews AS (
    SELECT request_id, bool_or(matches > 1) AS ambiguous,
        count(*) <> count(DISTINCT worker_id) AS faulty
    FROM entries LEFT JOIN names USING (full_name) GROUP BY 1
),
checked AS (
    SELECT r.*, t.id AS type_id, t.tariff,
        utp::BIGINT + av + power_cable + corrugated + cable_channel AS total_length,
        CASE
            WHEN crew IS NOT NULL AND elements IS NULL THEN '22032'
            WHEN length(address) > 100 OR length(job_comment) > 255 OR length(r.type_name) > 15
                THEN '22001'
            WHEN greatest(utp, av, power_cable, corrugated, cable_channel, total_length) > 32767
                OR least(utp, av, power_cable, corrugated, cable_channel, total_length) < -32768
                OR camera NOT BETWEEN -128 AND 127 THEN '22003'
            WHEN ambiguous THEN '21000'
            WHEN t.id IS NULL OR faulty THEN '23000'
            WHEN EXISTS (
                FROM jobs j WHERE j.job_date = r.job_date AND lower(j.address) = lower(r.address)
                    AND j.type_id = t.id
            ) THEN '23000'
        END AS fault
    FROM requests r LEFT JOIN crews USING (request_id)
        LEFT JOIN job_types t ON t.type_name = lower(r.type_name)
),
verdicts AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN job_date IS NOT NULL AND address IS NOT NULL
            AND request_id > min(request_id)
                OVER (PARTITION BY fault, job_date, lower(address), type_id) THEN '23000'
        ELSE 'NO ERROR'
    END AS error_code
    FROM checked
),
used_ids AS (
    SELECT id FROM jobs UNION SELECT job FROM executants UNION SELECT job_id FROM expendables
    UNION SELECT job_id FROM costs UNION SELECT job_id FROM wages
),
accepted AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM used_ids) + row_number()
        OVER (ORDER BY request_id) AS job_id,
        try_cast(CASE
            WHEN type_id = 1 AND camera <= 8 THEN tariff
            WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
            WHEN type_id IN (2, 4) THEN tariff
            WHEN type_id = 3 THEN tariff * camera
        END AS DECIMAL(11, 2)) AS job_cost
    FROM verdicts WHERE error_code = 'NO ERROR'
),
members AS (
    SELECT request_id, job_id, worker_id,
        (round(job_cost * 100 / len(elements))::BIGINT * 0.01)::DECIMAL(11, 2) AS wage
    FROM accepted JOIN entries USING (request_id) JOIN names USING (full_name)
),
all_jobs AS (SELECT id, job_date, address FROM jobs UNION ALL SELECT job_id, job_date, address
    FROM accepted),
all_crews AS (SELECT job, worker FROM executants UNION ALL SELECT job_id, worker_id FROM members),
sites AS (SELECT lower(address) AS site, count(*) AS n, min(id) AS id FROM all_jobs GROUP BY 1),
people AS (
    SELECT lower(first_name || ' ' || surname) AS person, count(*) AS n, min(id) AS id FROM workers
        GROUP BY 1
),
matched AS (
    SELECT DISTINCT seq, kind, amount,
        coalesce(s.n, 0) AS job_matches,
        CASE WHEN kind = 'wage' THEN coalesce(p.n, 0) END AS worker_matches,
        CASE WHEN s.n = 1 THEN s.id END AS job_id,
        CASE WHEN kind = 'wage' AND p.n = 1 THEN p.id END AS worker_id
    FROM pay_corrections
    LEFT JOIN sites s ON site = lower(address)
    LEFT JOIN people p ON person = lower(worker_name)
    WHERE kind IN ('cost', 'wage')
),
winners AS (
    SELECT seq, kind, job_id, worker_id, amount FROM matched
    QUALIFY seq = max(seq) OVER (PARTITION BY kind, job_id, worker_id)
),
all_wages AS (
    SELECT job_id, worker_id, CASE WHEN seq IS NULL THEN wage ELSE amount END AS wage
    FROM (SELECT job_id, worker_id, wage FROM wages UNION ALL SELECT job_id, worker_id, wage
        FROM members)
    LEFT JOIN winners USING (job_id, worker_id)
),
earned AS (
    SELECT worker_id, year(job_date) AS pay_year, lower(monthname(job_date)) AS month_key,
        sum(wage)::DECIMAL(18, 2) AS net
    FROM all_wages w JOIN all_jobs j ON j.id = w.job_id GROUP BY ALL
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
all_months AS (
    SELECT worker_id, pay_year, pay_month, wage_month::DECIMAL(18, 2) AS net, false AS is_new
        FROM monthly_wage
    UNION ALL
    SELECT p.worker_id, p.pay_year, pay_month, net, true
    FROM payees p
    LEFT JOIN earned e ON e.worker_id = p.worker_id AND e.pay_year = p.pay_year
        AND month_key = lower(pay_month)
    WHERE fate = 'stored'
),
counts AS (
    SELECT lower(first_name) AS name_key, year(job_date) AS job_year,
        lower(monthname(job_date)) AS month_key,
        count(*) AS job_count
    FROM all_crews JOIN all_jobs j ON j.id = job JOIN workers w ON w.id = worker GROUP BY ALL
)
SELECT worker_id, pay_month || ' ' || pay_year AS month_year,
    first_name || ' ' || surname AS worker_name,
    net AS net_wage, ceil(net * 100 / 94)::DECIMAL(18, 2) AS gross_wage, job_count, is_new
FROM all_months JOIN workers w ON w.id = worker_id
JOIN counts ON name_key = lower(first_name) AND job_year = pay_year AND month_key = lower(pay_month)
