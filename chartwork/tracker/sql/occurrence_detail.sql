WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
)
SELECT task_code, task_title, cadence, priority, occurrence_index, occurrence_id,
       if(person_key IS NULL, ' ', first_name || ' ' || last_name) AS assignee_name,
       department, role_title,
       (SELECT day FROM days WHERE key = assigned_date_key) AS assigned_date,
       (SELECT day FROM days WHERE key = due_date_key) AS due_date,
       (SELECT day FROM days WHERE key = completed_date_key) AS completed_date,
       ['Not Started', 'In Progress', 'Completed'][status_key] AS current_status,
       status_key = 3 AS is_terminal, days_from_assignment, days_to_complete, is_overdue
FROM fact_task_occurrence
JOIN dim_task_definition USING (task_definition_key)
LEFT JOIN (FROM dim_person WHERE is_current) ON person_key = assignee_person_key
WHERE status_key IN (1, 2, 3)
