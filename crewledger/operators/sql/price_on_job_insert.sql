-- Flat prices, which only mounting and dismounting have.
SELECT j.id AS job_id, job_date, CASE WHEN type_id IN (1, 2) THEN tariff END AS job_cost,
    type_id IN (1, 2) AS accepted
FROM jobs j LEFT JOIN job_types t ON t.id = j.type_id
