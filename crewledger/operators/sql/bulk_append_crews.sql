-- The verdict on each insert into executants, and the size of the crew after the load.
WITH inserts AS (
    SELECT DISTINCT seq, job_id, worker_id FROM row_edits
        WHERE edited_table = 'executants' AND verb = 'insert'
),
accepted AS (
    SELECT min(seq) AS seq,
        count(*) OVER (PARTITION BY job_id) + (SELECT count(*) FROM executants WHERE job = job_id)
            AS crew_size
    FROM inserts
    WHERE job_id IN (SELECT id FROM jobs) AND worker_id IN (SELECT id FROM workers)
        AND NOT EXISTS (FROM executants WHERE job = job_id AND worker = worker_id)
    GROUP BY job_id, worker_id
)
SELECT seq, CASE WHEN crew_size IS NULL THEN '23000' ELSE 'NO ERROR' END AS error_code, job_id,
    worker_id, crew_size
FROM inserts LEFT JOIN accepted USING (seq)
