WITH ages AS (
    SELECT strftime(day, '%Y%m%d')::INT AS due_date_key, (DATE '2025-10-01' - day::DATE)::INT AS age
    FROM generate_series(DATE '2020-01-01', DATE '2025-09-30', INTERVAL 1 DAY) AS series (day)
)
SELECT department, priority,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30' ELSE '1-7' END
           AS age_band,
       count(*) AS occurrence_count, count(*) FILTER (status_key = 1) AS not_started_count,
       max(age) AS oldest_days
FROM fact_task_occurrence
JOIN ages USING (due_date_key)
JOIN dim_task_definition USING (task_definition_key)
LEFT JOIN dim_person ON person_key = assignee_person_key
WHERE status_key IN (1, 2)
GROUP BY ALL
