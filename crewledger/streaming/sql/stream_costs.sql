-- The price of every materials row whose job is known.
SELECT job_id, try_cast(CASE
    WHEN type_id = 1 AND camera <= 8 THEN tariff
    WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
    WHEN type_id IN (2, 4) THEN tariff
    WHEN type_id = 3 THEN tariff * camera
END AS DECIMAL(11, 2)) AS job_cost
FROM expendables JOIN jobs j ON j.id = job_id LEFT JOIN job_types t ON t.id = type_id
