-- Booked and collected revenue by year, month and type, with subtotals.
SELECT (3 - grouping(job_year) - grouping(job_month) - grouping(type_id))::INTEGER AS depth,
    job_year, job_month, type_id, count(*) AS job_count,
        count(*) - count(job_cost) AS unpriced_jobs,
    coalesce(sum(job_cost), 0)::DECIMAL(18, 2) AS booked,
    coalesce(sum(job_cost) FILTER (is_paid), 0)::DECIMAL(18, 2) AS collected
FROM (
    SELECT year(job_date)::INTEGER AS job_year, month(job_date)::INTEGER AS job_month, type_id,
        is_paid, job_cost
    FROM jobs j LEFT JOIN costs ON job_id = j.id
)
GROUP BY ROLLUP (job_year, job_month, type_id)
HAVING count(*) > 0
