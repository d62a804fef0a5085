-- Stored values that break a rule of their column.
WITH findings (ledger_table, checked_column, error_code, bad_rows, first_bad_id) AS (
    SELECT 'job_types', 'id', '23000', count(*), min(id) FROM job_types WHERE id IS NULL
    UNION ALL SELECT 'job_types', 'type_name', '23000', count(*), min(id) FROM job_types
        WHERE type_name IS NULL
    UNION ALL SELECT 'workers', 'id', '23000', count(*), min(id) FROM workers WHERE id IS NULL
    UNION ALL SELECT 'workers', 'first_name', '23000', count(*), min(id) FROM workers
        WHERE first_name IS NULL
    UNION ALL SELECT 'workers', 'surname', '23000', count(*), min(id) FROM workers
        WHERE surname IS NULL
    UNION ALL SELECT 'jobs', 'id', '23000', count(*), min(id) FROM jobs WHERE id IS NULL
    UNION ALL SELECT 'jobs', 'type_id', '23000', count(*), min(id) FROM jobs WHERE type_id IS NULL
    UNION ALL SELECT 'expendables', 'id', '23000', count(*), min(id) FROM expendables
        WHERE id IS NULL
    UNION ALL SELECT 'expendables', 'job_id', '23000', count(*), min(id) FROM expendables
        WHERE job_id IS NULL
    UNION ALL SELECT 'executants', 'id', '23000', count(*), min(id) FROM executants WHERE id IS NULL
    UNION ALL SELECT 'executants', 'worker', '23000', count(*), min(id) FROM executants
        WHERE worker IS NULL
    UNION ALL SELECT 'executants', 'job', '23000', count(*), min(id) FROM executants
        WHERE job IS NULL
    UNION ALL SELECT 'costs', 'id', '23000', count(*), min(id) FROM costs WHERE id IS NULL
    UNION ALL SELECT 'costs', 'job_id', '23000', count(*), min(id) FROM costs WHERE job_id IS NULL
    UNION ALL SELECT 'wages', 'id', '23000', count(*), min(id) FROM wages WHERE id IS NULL
    UNION ALL SELECT 'wages', 'worker_id', '23000', count(*), min(id) FROM wages
        WHERE worker_id IS NULL
    UNION ALL SELECT 'wages', 'job_id', '23000', count(*), min(id) FROM wages WHERE job_id IS NULL
    UNION ALL SELECT 'monthly_wage', 'id', '23000', count(*), min(id) FROM monthly_wage
        WHERE id IS NULL
    UNION ALL SELECT 'job_types', 'type_name', '22001', count(*), min(id) FROM job_types
        WHERE length(type_name) > 15
    UNION ALL SELECT 'job_types', 'type_comment', '22001', count(*), min(id) FROM job_types
        WHERE length(type_comment) > 255
    UNION ALL SELECT 'workers', 'first_name', '22001', count(*), min(id) FROM workers
        WHERE length(first_name) > 100
    UNION ALL SELECT 'workers', 'surname', '22001', count(*), min(id) FROM workers
        WHERE length(surname) > 100
    UNION ALL SELECT 'jobs', 'address', '22001', count(*), min(id) FROM jobs
        WHERE length(address) > 100
    UNION ALL SELECT 'jobs', 'job_comment', '22001', count(*), min(id) FROM jobs
        WHERE length(job_comment) > 255
    UNION ALL SELECT 'monthly_wage', 'pay_month', '22001', count(*), min(id) FROM monthly_wage
        WHERE length(pay_month) > 15
    UNION ALL SELECT 'monthly_wage', 'pay_year', '22003', count(*), min(id) FROM monthly_wage
        WHERE pay_year NOT BETWEEN 0 AND 65535
    UNION ALL SELECT 'job_types', 'type_name', '01000', count(*), min(id) FROM job_types
    WHERE type_name NOT IN ('mount', 'demount', 'camera', 'registrator', 'other_mount',
        'other_demount')
    UNION ALL SELECT 'expendables', 'total_length', '22003', count(*), min(id) FROM expendables
    WHERE utp::BIGINT + av + power_cable + corrugated + cable_channel NOT BETWEEN -32768 AND 32767
)
SELECT * FROM findings
