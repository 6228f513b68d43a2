SELECT occurrence_key, occurrence_id, task_definition_key, assignee_person_key, status_key,
       due_date_key, due_date_key // 100 AS due_month
FROM fact_task_occurrence
WHERE due_date_key BETWEEN 20250315 AND 20250614
