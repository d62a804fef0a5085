-- Assignments per worker.
SELECT worker AS worker_id, count(*) AS job_count FROM executants GROUP BY 1
