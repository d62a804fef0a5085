-- Booked costs per type beside the same jobs at the current and the new tariff.
WITH updates AS (
    SELECT type_id, tariff FROM row_edits
    WHERE edited_table = 'job_types' AND verb = 'update' AND list_contains(given, 'tariff')
    QUALIFY row_number() OVER (PARTITION BY type_id ORDER BY seq DESC) = 1
),
tariffs AS (
    SELECT t.id AS type_id, t.tariff AS old_tariff,
        CASE WHEN u.type_id IS NULL THEN t.tariff ELSE u.tariff END AS new_tariff
    FROM job_types t LEFT JOIN updates u ON u.type_id = t.id
),
booked AS (
    SELECT type_id, camera, job_cost
    FROM costs JOIN expendables USING (job_id) JOIN jobs j ON j.id = job_id
        WHERE job_cost IS NOT NULL
)
SELECT type_id, old_tariff, new_tariff, count(job_cost) AS job_count,
    sum(job_cost)::DECIMAL(18, 2) AS booked_total,
    (sum(try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN old_tariff
        WHEN type_id = 1 THEN old_tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN old_tariff
        WHEN type_id = 3 THEN old_tariff * camera
    END AS DECIMAL(11, 2))) FILTER (job_cost IS NOT NULL))::DECIMAL(18, 2) AS old_total,
    (sum(try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN new_tariff
        WHEN type_id = 1 THEN new_tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN new_tariff
        WHEN type_id = 3 THEN new_tariff * camera
    END AS DECIMAL(11, 2))) FILTER (job_cost IS NOT NULL))::DECIMAL(18, 2) AS new_total
FROM tariffs LEFT JOIN booked USING (type_id)
GROUP BY ALL
