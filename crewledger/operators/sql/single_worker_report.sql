-- Jobs and unset wages of worker 2 by month name.
WITH items AS (
    SELECT worker, job, 'assignment' AS item FROM executants
    UNION ALL SELECT worker_id, job_id, 'unset wage' FROM wages WHERE wage IS NULL
)
SELECT monthname(job_date) AS month_name, first_name,
    count(*) FILTER (item = 'assignment') AS job_count,
        count(*) FILTER (item = 'unset wage') AS missing_wages
FROM items JOIN jobs j ON j.id = job JOIN workers w ON w.id = worker
WHERE worker = 2
GROUP BY ALL
