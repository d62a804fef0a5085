-- Row counts and money totals of newly loaded books.
WITH loaded_jobs AS (FROM jobs WHERE type_id IN (SELECT id FROM job_types)),
loaded_crews AS (
    SELECT job AS job_id, count(*) OVER (PARTITION BY job) AS crew_size
    FROM executants WHERE job IN (SELECT id FROM loaded_jobs) AND worker IN (SELECT id FROM workers)
),
priced AS (
    SELECT job_id, try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN tariff
        WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN tariff
        WHEN type_id = 3 THEN tariff * camera
    END AS DECIMAL(11, 2)) AS job_cost
    FROM expendables JOIN loaded_jobs j ON j.id = job_id JOIN job_types t ON t.id = type_id
),
totals (ledger_table, row_count, refused_rows, money_total) AS (
    SELECT 'job_types', count(*), 0, NULL FROM job_types
    UNION ALL SELECT 'workers', count(*), 0, NULL FROM workers
    UNION ALL SELECT 'jobs', count(*), (SELECT count(*) FROM jobs) - count(*), NULL FROM loaded_jobs
    UNION ALL SELECT 'executants', count(*), (SELECT count(*) FROM executants) - count(*), NULL
        FROM loaded_crews
    UNION ALL SELECT 'expendables', count(*), (SELECT count(*) FROM expendables) - count(*), NULL
        FROM priced
    UNION ALL SELECT 'costs', count(*), 0, sum(job_cost) FROM priced
    UNION ALL SELECT 'wages', count(*), 0,
        sum((round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2))
    FROM priced JOIN loaded_crews USING (job_id)
    UNION ALL SELECT 'monthly_wage', 0, 0, NULL
    UNION ALL SELECT 'logs', 0, 0, NULL
)
SELECT ledger_table, row_count, refused_rows, money_total::DECIMAL(18, 2) AS money_total FROM totals
