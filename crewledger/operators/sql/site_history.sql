-- The jobs at each address, summed up.
SELECT lower(address) AS site, count(*) AS job_count, min(job_date) AS first_date,
    max(job_date) AS last_date,
    first(j.id ORDER BY job_date DESC NULLS LAST, j.id DESC) AS last_job_id,
    first(type_id ORDER BY job_date DESC NULLS LAST, j.id DESC) AS last_type_id,
    sum(job_cost)::DECIMAL(18, 2) AS total_cost,
        count(*) FILTER (is_paid IS NOT TRUE) AS unpaid_jobs
FROM jobs j LEFT JOIN costs ON job_id = j.id
WHERE address IS NOT NULL
GROUP BY 1
