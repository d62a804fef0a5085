-- Each line of the call log, without its time and wording.
WITH used_ids AS (
    SELECT id FROM jobs
    UNION SELECT job_id FROM expendables UNION SELECT job FROM executants
    UNION SELECT job_id FROM costs UNION SELECT job_id FROM wages
),
names AS (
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
payroll_status AS (
    SELECT request_id, received_at,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN bool_or(fate = 'ambiguous') THEN '21000'
            WHEN bool_or(fate = 'duplicate') THEN '23000'
            ELSE 'NO ERROR'
        END AS error_code,
        count(*) FILTER (fate = 'stored') AS stored_rows,
        count(*) FILTER (fate = 'stored' AND worker_id IS NULL) AS unresolved_names
    FROM payroll_calls LEFT JOIN payees USING (request_id) GROUP BY request_id, received_at, fault
)
SELECT 'jobs, executants, expendables, wages' AS table_name, request_id, error_code,
    CASE WHEN error_code = 'NO ERROR' THEN
        (SELECT coalesce(max(id), 0) FROM used_ids) + row_number()
            OVER (PARTITION BY error_code ORDER BY request_id)
    END AS table_id
FROM verdicts
UNION ALL
SELECT 'monthly_wage', request_id, error_code,
    CASE WHEN error_code = 'NO ERROR' AND stored_rows > 0 THEN
        (SELECT coalesce(max(id), 0)
            FROM monthly_wage) + (sum(stored_rows) OVER (ORDER BY request_id))::BIGINT
    END
FROM payroll_status
