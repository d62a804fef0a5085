-- Unpaid jobs by type and age on 2022-07-01.
WITH unpaid AS (
    SELECT type_id, DATE '2022-07-01' - job_date AS age, job_cost,
        (SELECT sum(wage) FROM wages w WHERE w.job_id = j.id) AS job_wages
    FROM jobs j LEFT JOIN costs ON job_id = j.id WHERE is_paid IS NOT TRUE
)
SELECT type_id,
    CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age > 90 THEN 'over 90'
        WHEN age > 60 THEN '61-90'
        WHEN age > 30 THEN '31-60'
        ELSE '0-30'
    END AS age_band,
    count(*) AS job_count, count(*) - count(job_cost) AS unpriced_jobs,
    coalesce(sum(job_cost), 0)::DECIMAL(18, 2) AS amount_due,
    coalesce(sum(job_wages), 0)::DECIMAL(18, 2) AS wages_booked
FROM unpaid
GROUP BY ALL
