-- Monthly use of each material and its change from the month before.
WITH monthly AS (
    SELECT month_start, material, coalesce(sum(used), 0)::BIGINT AS quantity,
        count(*) FILTER (used > 0) AS jobs_using, count(*) - count(used) AS unknown_rows
    FROM (
        SELECT date_trunc('month', job_date)::DATE AS month_start,
            unnest(['utp', 'av', 'power_cable', 'corrugated', 'cable_channel', 'camera'])
                AS material,
            unnest([utp, av, power_cable, corrugated, cable_channel, camera]) AS used
        FROM expendables JOIN jobs j ON j.id = job_id WHERE job_date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT m.*, m.quantity - p.quantity AS quantity_change
FROM monthly m LEFT JOIN monthly p ON p.material = m.material
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
