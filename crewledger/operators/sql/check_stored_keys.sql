-- Breaches of each table's id and natural key. A key with a null part is null, and isn't counted.
WITH tallies (ledger_table, unique_key, rows_per_key) AS (
    SELECT 'job_types', 'id', map_values(histogram(id)) FROM job_types
    UNION ALL SELECT 'job_types', 'type_name', map_values(histogram(lower(type_name)))
        FROM job_types
    UNION ALL SELECT 'workers', 'id', map_values(histogram(id)) FROM workers
    UNION ALL SELECT 'workers', 'phone', map_values(histogram(phone)) FROM workers
    UNION ALL SELECT 'jobs', 'id', map_values(histogram(id)) FROM jobs
    UNION ALL SELECT 'jobs', 'job_date, address, type_id',
        map_values(histogram(job_date || ':' || type_id || ':' || lower(address))) FROM jobs
    UNION ALL SELECT 'expendables', 'id', map_values(histogram(id)) FROM expendables
    UNION ALL SELECT 'expendables', 'job_id', map_values(histogram(job_id)) FROM expendables
    UNION ALL SELECT 'executants', 'id', map_values(histogram(id)) FROM executants
    UNION ALL SELECT 'executants', 'worker, job', map_values(histogram(worker || ':' || job))
        FROM executants
    UNION ALL SELECT 'costs', 'id', map_values(histogram(id)) FROM costs
    UNION ALL SELECT 'costs', 'job_id', map_values(histogram(job_id)) FROM costs
    UNION ALL SELECT 'wages', 'id', map_values(histogram(id)) FROM wages
    UNION ALL SELECT 'wages', 'worker_id, job_id', map_values(histogram(worker_id || ':' || job_id))
        FROM wages
    UNION ALL SELECT 'monthly_wage', 'id', map_values(histogram(id)) FROM monthly_wage
    UNION ALL SELECT 'monthly_wage', 'pay_year, pay_month, worker_id',
        map_values(histogram(pay_year || ':' || worker_id || ':' || lower(pay_month)))
        FROM monthly_wage
)
SELECT ledger_table, unique_key, coalesce(sum(n), 0)::BIGINT AS keyed_rows,
    count(*) FILTER (n > 1) AS repeated_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT ledger_table, unique_key, unnest(coalesce(rows_per_key, [NULL]))::BIGINT AS n
    FROM tallies)
GROUP BY ALL
