-- Deliveries and distinct requests per hour.
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (job_date < date_trunc('month', received_at)) AS back_dated,
    count(DISTINCT request_id) FILTER (job_date IS NULL) AS undated
FROM job_requests
GROUP BY 1
