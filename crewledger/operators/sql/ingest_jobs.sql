-- Each accepted request as a new job, one row per crew member.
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
)
SELECT request_id, worker_id, job_id, job_date, address, type_id, false AS is_paid,
    total_length::INTEGER AS total_length, job_cost, wage
FROM accepted LEFT JOIN members USING (request_id, job_id)
