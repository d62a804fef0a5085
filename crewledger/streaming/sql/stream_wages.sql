-- Equal shares of each cost that has no stored wages.
WITH crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM executants GROUP BY 1)
SELECT job_id, worker AS worker_id,
    (round(job_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2) AS wage
FROM costs JOIN crew_sizes USING (job_id) JOIN executants ON job = job_id
WHERE job_id NOT IN (SELECT job_id FROM wages)
