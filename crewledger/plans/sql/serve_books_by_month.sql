-- Rows and money of the tables and views by month of job, before and after the corrections.
WITH sites AS (
    SELECT lower(address) AS site, min(id) AS job_id FROM jobs GROUP BY 1 HAVING count(*) = 1
),
people AS (
    SELECT lower(first_name || ' ' || surname) AS person, min(id) AS worker_id
    FROM workers GROUP BY 1 HAVING count(*) = 1
),
matched AS (
    SELECT seq, kind, amount, job_id, CASE WHEN kind = 'wage' THEN worker_id END AS worker_id
    FROM pay_corrections JOIN sites ON lower(address) = site
        LEFT JOIN people ON lower(worker_name) = person
),
winners AS (
    SELECT DISTINCT 1 AS stage, * FROM matched
    QUALIFY seq = max(seq) OVER (PARTITION BY kind, job_id, worker_id)
),
stages AS (SELECT unnest([0, 1]) AS stage),
staged_costs AS (
    SELECT s.stage, c.job_id, CASE WHEN seq IS NULL THEN job_cost ELSE amount END AS amount
    FROM stages s CROSS JOIN costs c
        LEFT JOIN winners w ON w.stage = s.stage AND kind = 'cost' AND w.job_id = c.job_id
),
staged_wages AS (
    SELECT s.stage, g.job_id, CASE WHEN seq IS NULL THEN wage ELSE amount END AS amount
    FROM stages s CROSS JOIN wages g
        LEFT JOIN winners w ON w.stage = s.stage AND kind = 'wage' AND w.job_id = g.job_id
            AND w.worker_id = g.worker_id
),
worked_months AS (
    SELECT DISTINCT lower(first_name) AS name_key, year(job_date) AS pay_year,
        lower(monthname(job_date)) AS month_key
    FROM executants JOIN jobs ON job = jobs.id JOIN workers ON worker = workers.id
),
unchanged AS (
    SELECT 'job_types' AS relation, NULL::BIGINT AS job_id, NULL::DECIMAL(18, 2) AS amount
    FROM job_types
    UNION ALL SELECT 'workers', NULL, NULL FROM workers
    UNION ALL SELECT 'jobs', id, NULL FROM jobs
    UNION ALL SELECT 'expendables', job_id, NULL FROM expendables
    UNION ALL SELECT 'executants', job, NULL FROM executants
    UNION ALL SELECT 'monthly_wage', NULL, wage_month FROM monthly_wage
    UNION ALL SELECT 'monthly_wage_statement', NULL, wage_month
    FROM monthly_wage m JOIN workers ON worker_id = workers.id
        JOIN worked_months d ON name_key = lower(first_name) AND d.pay_year = m.pay_year
            AND month_key = lower(pay_month)
),
lines AS (
    SELECT stage, relation, job_id, amount FROM stages CROSS JOIN unchanged
    UNION ALL SELECT stage, 'costs', job_id, amount FROM staged_costs
    UNION ALL SELECT stage, 'wages', job_id, amount FROM staged_wages
    UNION ALL SELECT stage, 'job_overview', job_id, amount
    FROM staged_costs JOIN expendables USING (job_id) JOIN jobs ON job_id = jobs.id
    WHERE type_id IN (SELECT id FROM job_types) AND job_id IN (SELECT job FROM executants)
)
SELECT stage, relation, date_trunc('month', job_date)::DATE AS month_start, count(*) AS row_count,
    sum(amount)::DECIMAL(18, 2) AS money_total
FROM lines LEFT JOIN jobs ON job_id = jobs.id
GROUP BY ALL
