-- Wages booked after their month was first closed.
SELECT w.id AS wage_id, w.worker_id, job_id, wage, min(m.created_at) AS closed_at,
    (w.created_at::DATE - min(m.created_at)::DATE)::INTEGER AS days_late
FROM wages w JOIN jobs j ON j.id = job_id
JOIN monthly_wage m
    ON m.worker_id = w.worker_id AND pay_year = year(job_date)
        AND lower(pay_month) = lower(monthname(job_date))
GROUP BY w.id, w.worker_id, job_id, wage, w.created_at
HAVING w.created_at > min(m.created_at)
