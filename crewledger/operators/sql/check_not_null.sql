-- Required values that an insert lacks.
WITH inserts AS (FROM row_edits WHERE verb = 'insert')
SELECT *, '23000' AS error_code FROM (
    SELECT seq, edited_table, 'type_id' AS bad_column FROM inserts
        WHERE edited_table = 'jobs' AND type_id IS NULL
    UNION SELECT seq, edited_table, 'first_name' FROM inserts
    WHERE edited_table = 'workers'
        AND (first_name IS NULL OR NOT list_contains(given, 'first_name'))
    UNION SELECT seq, edited_table, 'surname' FROM inserts
    WHERE edited_table = 'workers' AND (surname IS NULL OR NOT list_contains(given, 'surname'))
    UNION SELECT seq, edited_table, 'job_id' FROM inserts
    WHERE edited_table IN ('expendables', 'executants') AND job_id IS NULL
    UNION SELECT seq, edited_table, 'worker_id' FROM inserts
        WHERE edited_table = 'executants' AND worker_id IS NULL
)
