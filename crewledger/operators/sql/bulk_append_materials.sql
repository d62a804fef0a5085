-- The verdict on each insert into expendables, with its total length and price.
WITH inserts AS (
    SELECT DISTINCT seq, job_id,
        CASE WHEN list_contains(given, 'utp') THEN utp ELSE 0 END AS utp,
        CASE WHEN list_contains(given, 'av') THEN av ELSE 0 END AS av,
        CASE WHEN list_contains(given, 'power_cable') THEN power_cable ELSE 0 END AS power_cable,
        CASE WHEN list_contains(given, 'corrugated') THEN corrugated ELSE 0 END AS corrugated,
        CASE WHEN list_contains(given, 'cable_channel') THEN cable_channel
            ELSE 0 END AS cable_channel,
        CASE WHEN list_contains(given, 'camera') THEN camera ELSE 0 END AS camera
    FROM row_edits WHERE edited_table = 'expendables' AND verb = 'insert'
),
checked AS (
    SELECT *, utp::BIGINT + av + power_cable + corrugated + cable_channel AS total_length, CASE
        WHEN greatest(utp, av, power_cable, corrugated, cable_channel, total_length) > 32767
            OR least(utp, av, power_cable, corrugated, cable_channel, total_length) < -32768
            OR camera NOT BETWEEN -128 AND 127 THEN '22003'
    END AS fault
    FROM inserts
),
accepted AS (
    SELECT seq, total_length::INTEGER AS total_length, try_cast(CASE
        WHEN type_id = 1 AND camera <= 8 THEN tariff
        WHEN type_id = 1 THEN tariff + (camera::BIGINT - 8) * 1000
        WHEN type_id IN (2, 4) THEN tariff
        WHEN type_id = 3 THEN tariff * camera
    END AS DECIMAL(11, 2)) AS job_cost
    FROM checked JOIN jobs j ON j.id = job_id LEFT JOIN job_types t ON t.id = type_id
    WHERE fault IS NULL
        AND job_id NOT IN (SELECT job_id FROM expendables UNION SELECT job_id FROM costs)
        AND job_id NOT IN (
            SELECT w.job_id FROM wages w JOIN executants ON job = w.job_id AND worker = w.worker_id
        )
    QUALIFY seq = min(seq) OVER (PARTITION BY job_id)
)
SELECT seq, CASE WHEN a.seq IS NULL THEN coalesce(fault, '23000') ELSE 'NO ERROR' END AS error_code,
    job_id, a.total_length, job_cost
FROM checked LEFT JOIN accepted a USING (seq)
