-- Assignments whose wage is unset.
SELECT job_date, address, first_name || ' ' || surname AS worker_name, wage
FROM wages JOIN jobs j ON j.id = job_id JOIN workers w ON w.id = worker_id
WHERE wage IS NULL
