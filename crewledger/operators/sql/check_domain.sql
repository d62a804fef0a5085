-- Given values that don't fit their column.
WITH edits AS (FROM row_edits WHERE verb IN ('insert', 'update')),
cells AS (
    SELECT seq, edited_table, given, unnest([
        {'bad_column': 'address', 'error_code': '22001', 'bad': length(address) > 100},
        {'bad_column': 'first_name', 'error_code': '22001', 'bad': length(first_name) > 100},
        {'bad_column': 'surname', 'error_code': '22001', 'bad': length(surname) > 100},
        {'bad_column': 'job_comment', 'error_code': '22001', 'bad': length(job_comment) > 255},
        {'bad_column': 'utp', 'error_code': '22003', 'bad': utp NOT BETWEEN -32768 AND 32767},
        {'bad_column': 'av', 'error_code': '22003', 'bad': av NOT BETWEEN -32768 AND 32767},
        {'bad_column': 'power_cable', 'error_code': '22003',
            'bad': power_cable NOT BETWEEN -32768 AND 32767},
        {'bad_column': 'corrugated', 'error_code': '22003',
            'bad': corrugated NOT BETWEEN -32768 AND 32767},
        {'bad_column': 'cable_channel', 'error_code': '22003',
            'bad': cable_channel NOT BETWEEN -32768 AND 32767},
        {'bad_column': 'camera', 'error_code': '22003', 'bad': camera NOT BETWEEN -128 AND 127},
        {'bad_column': 'job_date', 'error_code': '22007', 'bad': job_date IS NOT NULL AND (
            CASE WHEN regexp_full_match(job_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(job_date AS DATE) END
        ) IS NULL}
    ], recursive := true)
    FROM edits
),
quantities AS (
    SELECT seq, edited_table,
        CASE WHEN list_contains(given, 'utp') THEN utp ELSE 0 END AS utp,
        CASE WHEN list_contains(given, 'av') THEN av ELSE 0 END AS av,
        CASE WHEN list_contains(given, 'power_cable') THEN power_cable ELSE 0 END AS power_cable,
        CASE WHEN list_contains(given, 'corrugated') THEN corrugated ELSE 0 END AS corrugated,
        CASE WHEN list_contains(given, 'cable_channel') THEN cable_channel
            ELSE 0 END AS cable_channel,
        CASE WHEN list_contains(given, 'camera') THEN camera ELSE 0 END AS camera
    FROM edits WHERE verb = 'insert'
)
SELECT seq, edited_table, bad_column, error_code FROM cells
    WHERE bad AND list_contains(given, bad_column)
UNION
SELECT seq, edited_table, 'total_length', '22003' FROM quantities
WHERE utp::BIGINT + av + power_cable + corrugated + cable_channel NOT BETWEEN -32768 AND 32767
