-- The ten best-paid workers of each quarter.
WITH earnings AS (
    SELECT date_trunc('quarter', job_date)::DATE AS quarter_start, worker_id,
        first_name || ' ' || surname AS worker_name, sum(wage)::DECIMAL(18, 2) AS earned
    FROM wages JOIN jobs j ON j.id = job_id JOIN workers w ON w.id = worker_id
    WHERE wage IS NOT NULL AND job_date IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY quarter_start ORDER BY earned DESC))::INTEGER AS pay_rank,
    earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY quarter_start), 0)::DOUBLE AS pay_share
FROM earnings
QUALIFY pay_rank <= 10
