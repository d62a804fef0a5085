-- Per worker, the mounts that were followed by a repair within 30 days.
WITH placed AS (
    SELECT id, job_date, lower(address) AS site, type_id FROM jobs
        WHERE job_date IS NOT NULL AND address IS NOT NULL
),
repairs AS (
    SELECT m.id, r.job_date - m.job_date AS days
    FROM placed r JOIN placed m ON m.site = r.site AND m.job_date < r.job_date
    WHERE r.type_id IN (3, 4) AND m.type_id = 1
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY m.job_date DESC, m.id DESC) = 1
),
installed AS (
    SELECT id, count(*) FILTER (days <= 30) AS n FROM placed LEFT JOIN repairs USING (id)
        WHERE type_id = 1 GROUP BY 1
)
SELECT worker AS worker_id, count(*) AS mounts, count(*) FILTER (n > 0) AS mounts_called_back,
    sum(n)::BIGINT AS callbacks, mounts_called_back / mounts AS callback_rate
FROM installed m JOIN executants ON job = m.id
GROUP BY 1
