-- Each wage with its line number in the month and its running total in the year.
SELECT worker_id, job_id, job_date, wage,
    row_number() OVER (PARTITION BY worker_id, year(job_date), month(job_date) ORDER BY job_date,
        job_id) AS line_no,
    sum(wage) OVER (PARTITION BY worker_id, year(job_date) ORDER BY job_date, job_id)::DECIMAL(18,
        2) AS year_to_date
FROM wages JOIN jobs j ON j.id = job_id
WHERE job_date IS NOT NULL
