WITH known AS (FROM fact_task_occurrence JOIN dim_task_definition USING (task_definition_key))
SELECT 'dim_person' AS object_name, 'table' AS kind, 13 AS column_count, count(*) AS row_count
FROM dim_person
UNION ALL
SELECT 'dim_task_definition', 'table', 10, count(*) FROM dim_task_definition
UNION ALL
SELECT 'fact_task_occurrence', 'table', 14, count(*) FROM fact_task_occurrence
UNION ALL
SELECT 'fact_status_change', 'table', 11, count(*) FROM fact_status_change
UNION ALL
SELECT 'dim_occurrence_status', 'table', 9, 3
UNION ALL
SELECT 'dim_date', 'table', 17, DATE '2036-01-01' - DATE '2020-01-01'
UNION ALL
SELECT 'vw_occurrence_detail', 'view', 17, count(*) FROM known WHERE status_key IN (1, 2, 3)
UNION ALL
SELECT 'vw_person_completion_time', 'view', 10,
       count(DISTINCT (first_name, last_name, department, task_title, cadence))
FROM known JOIN dim_person ON person_key = assignee_person_key
WHERE status_key = 3 AND is_current
UNION ALL
SELECT 'vw_task_summary', 'view', 12, count(*) FROM dim_task_definition
UNION ALL
SELECT 'vw_status_audit_trail', 'view', 8, count(*)
FROM fact_status_change
SEMI JOIN dim_task_definition USING (task_definition_key)
SEMI JOIN fact_task_occurrence USING (occurrence_key)
WHERE to_status_key IN (1, 2, 3)
