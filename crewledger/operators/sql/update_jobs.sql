-- Payment state and comment of every job after the updates.
WITH updates AS (
    FROM row_edits
    WHERE edited_table = 'jobs' AND verb = 'update'
        AND NOT (list_contains(given, 'job_comment') AND coalesce(length(job_comment), 0) > 255)
),
payments AS (
    SELECT job_id, is_paid FROM updates WHERE list_contains(given, 'is_paid')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) = 1
),
remarks AS (
    SELECT job_id, job_comment FROM updates WHERE list_contains(given, 'job_comment')
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) = 1
),
merged AS (
    SELECT j.*,
        CASE WHEN p.job_id IS NULL THEN j.is_paid ELSE p.is_paid END AS new_paid,
        CASE WHEN r.job_id IS NULL THEN j.job_comment ELSE r.job_comment END AS new_comment
    FROM jobs j LEFT JOIN payments p ON p.job_id = j.id LEFT JOIN remarks r ON r.job_id = j.id
)
SELECT id, new_paid AS is_paid, new_comment AS job_comment,
    CASE
        WHEN new_paid IS DISTINCT FROM m.is_paid OR new_comment IS DISTINCT FROM m.job_comment
        THEN TIMESTAMP '2024-02-01 00:00:00' ELSE updated_at
    END AS updated_at
FROM merged m
