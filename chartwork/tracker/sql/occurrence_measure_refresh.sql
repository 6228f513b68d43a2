WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
), dated AS (
    SELECT occurrence_key,
           (SELECT day FROM days WHERE key = assigned_date_key) AS assigned,
           (SELECT day FROM days WHERE key = due_date_key) AS due,
           (SELECT day FROM days WHERE key = completed_date_key) AS completed
    FROM fact_task_occurrence
)
SELECT occurrence_key,
       if(completed < due, 0, completed - due)::INT AS days_to_complete,
       if(completed < assigned, 0, completed - assigned)::INT AS days_from_assignment,
       due IS NOT NULL AND coalesce(completed, DATE '2025-10-01') > due AS is_overdue
FROM dated
EXCEPT
SELECT occurrence_key, days_to_complete, days_from_assignment, is_overdue FROM fact_task_occurrence
