-- A mean in tenths, rounded half away from zero, is (20 * sum + sign * count) // (2 * count).
SELECT task_code, task_title, cadence, priority, max_occurrences,
       count(occurrence_id) AS total_occurrences,
       count(*) FILTER (status_key = 3) AS completed,
       count(*) FILTER (status_key = 2) AS in_progress,
       count(*) FILTER (status_key = 1) AS not_started,
       ((2000 * completed + total_occurrences) // nullif(2 * total_occurrences, 0)
        * 0.1)::DECIMAL(5, 1) AS pct_complete,
       count(*) FILTER (is_overdue) AS overdue_count,
       (((20 * sum(took) + sign(sum(took)) * count(took)) // nullif(2 * count(took), 0))::BIGINT
        * 0.1)::DECIMAL(10, 1) AS avg_days_to_complete
FROM (SELECT *, days_from_assignment AS took FROM fact_task_occurrence)
RIGHT JOIN dim_task_definition USING (task_definition_key)
GROUP BY task_definition_key, task_code, task_title, cadence, priority, max_occurrences
