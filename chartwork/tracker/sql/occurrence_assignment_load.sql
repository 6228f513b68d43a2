WITH requests AS (
    SELECT task_code, arg_max(assignee_person_id, change_id) AS wanted, arg_max(logged_at::DATE, change_id) AS day
    FROM task_feed
    WHERE assignee_person_id IS NOT NULL
    GROUP BY task_code
), judged AS (
    SELECT occurrence_key, wanted, day, assignee_person_key, assigned_date_key,
           (SELECT arg_max(person_key, (effective_date, person_key)) FROM dim_person
            WHERE person_id = wanted AND day BETWEEN effective_date AND expiry_date) AS version_key,
           EXISTS (FROM dim_person WHERE person_id = wanted AND person_key = assignee_person_key) AS held
    FROM fact_task_occurrence
    JOIN dim_task_definition USING (task_definition_key)
    JOIN requests USING (task_code)
    WHERE status_key IN (1, 2)
)
SELECT occurrence_key, wanted AS person_id, if(held, 'unchanged', 'no_version') AS outcome,
       assignee_person_key, assigned_date_key
FROM judged
WHERE held OR version_key IS NULL
UNION ALL
SELECT occurrence_key, wanted, if(assignee_person_key IS NULL, 'assigned', 'reassigned'), version_key,
       CASE WHEN year(day) BETWEEN 2020 AND 2035 THEN strftime(day, '%Y%m%d')::INT END
FROM judged
WHERE NOT held AND version_key IS NOT NULL
