WITH labels (key, label) AS (VALUES (1, 'Not Started'), (2, 'In Progress'), (3, 'Completed'))
SELECT change_key, changed_at,
       coalesce((SELECT first_name || ' ' || last_name FROM dim_person
                 WHERE is_current AND person_key = changed_by_person_key), ' ') AS changed_by,
       task_title, occurrence_id,
       (SELECT label FROM labels WHERE key = from_status_key) AS from_status,
       (SELECT label FROM labels WHERE key = to_status_key) AS to_status,
       change_reason,
       CASE WHEN change_date_key BETWEEN 20200101 AND 20351231
            THEN try_strptime(change_date_key::TEXT, '%Y%m%d')::DATE END AS change_date
FROM fact_status_change
JOIN dim_task_definition USING (task_definition_key)
JOIN fact_task_occurrence USING (occurrence_key)
WHERE to_status_key IN (1, 2, 3)
