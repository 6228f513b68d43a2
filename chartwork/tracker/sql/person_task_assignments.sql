SELECT person_id, task_code, count(*) AS assigned_count,
       count(*) FILTER (status_key = 3) AS completed_count,
       count(*) FILTER (is_overdue) AS overdue_count,
       count(*) / sum(count(*)) OVER (PARTITION BY task_code) AS task_share,
       count(*) OVER (PARTITION BY task_code) AS people_on_task,
       count(*) OVER (PARTITION BY person_id) AS tasks_of_person
FROM fact_task_occurrence
JOIN dim_task_definition USING (task_definition_key)
JOIN dim_person ON person_key = assignee_person_key
GROUP BY person_id, task_code
