-- Each job with its type, materials, cost and crew size.
WITH crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM executants GROUP BY 1)
SELECT job_date, address, job_comment, type_name,
    (utp::BIGINT + av + power_cable + corrugated + cable_channel)::INTEGER AS total_length,
    camera::INTEGER AS camera_count, job_cost, crew_size, is_paid
FROM expendables JOIN costs USING (job_id) JOIN crew_sizes USING (job_id)
JOIN jobs j ON j.id = job_id JOIN job_types t ON t.id = type_id
