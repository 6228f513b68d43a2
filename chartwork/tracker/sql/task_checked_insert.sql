WITH offered AS (
    SELECT DISTINCT change_id, task_code, task_title, coalesce(priority, 'normal') AS level,
           CASE WHEN task_code IS NULL OR task_title IS NULL OR cadence IS NULL OR max_occurrences IS NULL
                     THEN 'missing_value'
                WHEN length(task_code) > 100 OR length(task_title) > 255
                  OR greatest(length(cadence), length(level)) > 20 THEN 'too_long'
                WHEN cadence NOT IN ('once', 'daily', 'weekly', 'monthly') OR max_occurrences <= 0
                  OR level NOT IN ('low', 'normal', 'high', 'critical') THEN 'broken_rule'
           END AS fault
    FROM task_feed
), used AS (
    SELECT task_definition_key FROM dim_task_definition
    UNION SELECT task_definition_key FROM fact_task_occurrence
    UNION SELECT task_definition_key FROM fact_status_change
), judged AS (
    SELECT *,
           (SELECT coalesce(max(task_definition_key), 0) FROM used) + row_number() OVER (ORDER BY change_id)
               AS new_key,
           fault IS NULL AND task_code NOT IN (SELECT task_code FROM dim_task_definition)
               AND change_id = min(change_id) OVER (PARTITION BY task_code, fault) AS inserted
    FROM offered
)
SELECT change_id, task_code, if(inserted, 'inserted', coalesce(fault, 'duplicate_code')) AS outcome,
       if(inserted, new_key, NULL) AS task_definition_key, if(inserted, task_title, NULL) AS task_title,
       if(inserted, level, NULL) AS priority, if(inserted, 0, NULL) AS total_occurrences
FROM judged
