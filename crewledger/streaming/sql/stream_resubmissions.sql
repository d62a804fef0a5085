-- Runs of requests for one job with at most 30 minutes between neighbours.
WITH sent AS (
    SELECT DISTINCT request_id, received_at, job_date, lower(address) AS site,
        lower(type_name) AS type_name
    FROM job_requests WHERE job_date IS NOT NULL AND address IS NOT NULL AND type_name IS NOT NULL
),
pauses AS (
    SELECT *, received_at - INTERVAL 30 MINUTE
        > lag(received_at)
            OVER (PARTITION BY job_date, site, type_name ORDER BY received_at) AS after_pause
    FROM sent
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY job_date, site, type_name ORDER BY received_at) AS burst
    FROM pauses
)
SELECT min(request_id) AS first_request_id, job_date, site, type_name,
    min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS requests
FROM numbered
GROUP BY job_date, site, type_name, burst
HAVING count(*) >= 2
