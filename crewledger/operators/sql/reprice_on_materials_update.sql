-- New cost and share of each job whose last valid camera count differs from the stored one.
WITH crew_sizes AS (SELECT job AS job_id, count(*) AS crew_size FROM executants GROUP BY 1),
recounts AS (
    SELECT job_id, camera FROM row_edits
    WHERE edited_table = 'expendables' AND verb = 'update' AND list_contains(given, 'camera')
        AND coalesce(camera, 0) BETWEEN -128 AND 127
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) = 1
),
changed AS (
    SELECT r.* FROM recounts r JOIN expendables e USING (job_id)
        WHERE r.camera IS DISTINCT FROM e.camera
)
SELECT job_id, camera, job_cost AS old_cost,
    try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN tariff
        WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN tariff
        WHEN type_id = 3 THEN tariff * camera
    END AS DECIMAL(11, 2)) AS new_cost,
    (round(new_cost * 100 / crew_size)::BIGINT * 0.01)::DECIMAL(11, 2) AS new_wage
FROM changed JOIN costs USING (job_id) JOIN jobs j ON j.id = job_id
LEFT JOIN job_types t ON t.id = type_id LEFT JOIN crew_sizes USING (job_id)
WHERE type_id IN (1, 3)
