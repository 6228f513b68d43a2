WITH logged AS (
    SELECT DISTINCT ON (occurrence_key)
           occurrence_key, to_status_key,
           CASE WHEN to_status_key = 3 AND year(changed_at) BETWEEN 2020 AND 2035
                THEN strftime(changed_at, '%Y%m%d')::INT END AS completed
    FROM fact_status_change
    WHERE to_status_key IN (1, 2, 3)
    ORDER BY occurrence_key, changed_at DESC, change_key DESC
)
SELECT occurrence_key, occurrence_id, stored.status_key AS old_status_key,
       to_status_key AS status_key, completed AS completed_date_key
FROM fact_task_occurrence AS stored
JOIN logged USING (occurrence_key)
WHERE stored.status_key <> to_status_key OR stored.completed_date_key IS DISTINCT FROM completed
