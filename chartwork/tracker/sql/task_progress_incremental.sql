WITH live AS (
    SELECT task_definition_key, occurrence_id,
           coalesce((SELECT list_position(['not_started', 'in_progress', 'completed'], status_code)
                     FROM status_feed AS events
                     WHERE events.occurrence_id = o.occurrence_id AND changed_at > o.updated_on
                       AND status_code IN ('not_started', 'in_progress', 'completed')
                     ORDER BY changed_at DESC, event_id DESC LIMIT 1), status_key) AS status
    FROM fact_task_occurrence AS o
)
SELECT task_code, count(occurrence_id) AS total_occurrences,
       count(*) FILTER (status = 1) AS not_started,
       count(*) FILTER (status = 2) AS in_progress,
       count(*) FILTER (status = 3) AS completed
FROM dim_task_definition
LEFT JOIN live USING (task_definition_key)
GROUP BY task_code
