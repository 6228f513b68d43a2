WITH accepted AS (
    SELECT DISTINCT events.*, occurrence_key, task_definition_key,
           list_position(['not_started', 'in_progress', 'completed'], status_code) AS to_status_key
    FROM status_feed AS events
    JOIN fact_task_occurrence AS o USING (occurrence_id)
    WHERE status_code IN ('not_started', 'in_progress', 'completed') AND changed_at IS NOT NULL
      AND NOT EXISTS (FROM fact_status_change AS log
                      WHERE log.occurrence_key = o.occurrence_key
                        AND log.changed_at >= events.changed_at)
), chained AS (
    SELECT *,
           coalesce(lag(to_status_key) OVER (PARTITION BY occurrence_key ORDER BY changed_at, event_id),
                    (SELECT log.to_status_key FROM fact_status_change AS log
                     WHERE log.occurrence_key = accepted.occurrence_key
                     ORDER BY log.changed_at DESC, change_key DESC LIMIT 1)) AS from_status_key
    FROM accepted
)
SELECT event_id,
       (SELECT coalesce(max(change_key), 0) FROM fact_status_change)
           + row_number() OVER (ORDER BY changed_at, event_id) AS change_key,
       occurrence_key, task_definition_key,
       (SELECT arg_max(person_key, effective_date) FROM dim_person
        WHERE person_id = changed_by_person_id
          AND changed_at::DATE BETWEEN effective_date AND expiry_date) AS changed_by_person_key,
       from_status_key, to_status_key,
       CASE WHEN year(changed_at) BETWEEN 2020 AND 2035
            THEN strftime(changed_at, '%Y%m%d')::INT END AS change_date_key,
       changed_at, change_reason
FROM chained
WHERE from_status_key IS DISTINCT FROM to_status_key
