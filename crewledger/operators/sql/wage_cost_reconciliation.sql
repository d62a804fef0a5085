-- Jobs whose wages and cost disagree by more than rounding explains.
WITH totals AS (
    SELECT job_id, count(*) AS wage_rows, count(*) - count(wage) AS unset_wages,
        sum(wage)::DECIMAL(18, 2) AS wage_total
    FROM wages GROUP BY 1
)
SELECT job_id, job_cost, wage_rows, unset_wages, wage_total,
    (wage_total - job_cost)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN job_cost IS NULL AND wage_total IS NOT NULL THEN 'no_cost'
        WHEN difference > 0.005 * wage_rows THEN 'overpaid'
        WHEN job_cost IS NOT NULL AND unset_wages > 0 THEN 'wages_unset'
        WHEN difference < -0.005 * wage_rows THEN 'underpaid'
    END AS finding
FROM totals LEFT JOIN costs USING (job_id)
WHERE finding IS NOT NULL
