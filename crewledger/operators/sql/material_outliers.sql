-- Jobs whose total length lies over three interquartile ranges above their peers' upper quartile.
WITH cabled AS (
    SELECT job_id, type_id, camera::INTEGER AS camera,
        (utp::BIGINT + av + power_cable + corrugated + cable_channel)::INTEGER AS total_length
    FROM expendables JOIN jobs j ON j.id = job_id WHERE total_length > 0
),
peers AS (
    SELECT type_id, camera, count(*) AS peer_count,
        list_sort(list(total_length))[(count(*) + 3) // 4] AS q1,
        list_sort(list(total_length))[(3 * count(*) + 3) // 4] AS q3
    FROM cabled GROUP BY type_id, camera
)
SELECT * FROM cabled JOIN peers USING (type_id, camera)
    WHERE peer_count >= 8 AND total_length > q3 + 3 * (q3 - q1)
