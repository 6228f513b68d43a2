WITH task AS (
    SELECT task_definition_key, task_code
    FROM dim_task_definition JOIN fact_status_change USING (task_definition_key)
    GROUP BY ALL
    ORDER BY count(*) DESC, task_definition_key
    LIMIT 1
)
SELECT change_key, task_code, row_number() OVER (ORDER BY changed_at, change_key) AS position,
       occurrence_id, due_date_key, person_id AS changed_by_person_id,
       from_status_key, to_status_key, changed_at, change_reason
FROM fact_status_change
JOIN task USING (task_definition_key)
LEFT JOIN fact_task_occurrence USING (occurrence_key)
LEFT JOIN dim_person ON person_key = changed_by_person_key
