-- Jobs whose cost is unset.
SELECT job_date, address, job_cost FROM costs JOIN jobs j ON j.id = job_id WHERE job_cost IS NULL
