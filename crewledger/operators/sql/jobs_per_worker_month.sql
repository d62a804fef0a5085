-- Assignments per month name and first name.
SELECT monthname(job_date) AS month_name, min(first_name) AS first_name, count(*) AS job_count
FROM executants x JOIN jobs j ON j.id = x.job JOIN workers w ON w.id = x.worker
GROUP BY monthname(job_date), lower(first_name)
