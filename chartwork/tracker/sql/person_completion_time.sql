-- A mean in tenths, rounded half away from zero, is (20 * sum + sign * count) // (2 * count).
SELECT first_name || ' ' || last_name AS assignee_name, department, task_title, cadence,
       count(*) AS completed_count,
       min(took) AS fastest_days,
       (((20 * sum(took) + sign(sum(took)) * count(took)) // nullif(2 * count(took), 0))::BIGINT
        * 0.1)::DECIMAL(10, 1) AS avg_days_from_assignment,
       max(took) AS slowest_days,
       (((20 * sum(late) + sign(sum(late)) * count(late)) // nullif(2 * count(late), 0))::BIGINT
        * 0.1)::DECIMAL(10, 1) AS avg_days_vs_due_date,
       count(*) FILTER (is_overdue) AS overdue_count
FROM (SELECT *, days_from_assignment AS took, days_to_complete AS late FROM fact_task_occurrence)
JOIN dim_task_definition USING (task_definition_key)
JOIN dim_person ON person_key = assignee_person_key
WHERE status_key = 3 AND is_current
GROUP BY first_name, last_name, department, task_title, cadence
