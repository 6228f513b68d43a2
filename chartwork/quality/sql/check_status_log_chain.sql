SELECT change_key, 'broken_chain' AS violation, occurrence_key
FROM fact_status_change
WINDOW chain AS (PARTITION BY occurrence_key ORDER BY changed_at, change_key)
QUALIFY if(row_number() OVER chain = 1, from_status_key IS NOT NULL,
           from_status_key IS NULL OR from_status_key <> lag(to_status_key) OVER chain)
UNION ALL
SELECT change_key, 'wrong_task', occurrence_key
FROM fact_status_change AS log
JOIN fact_task_occurrence AS o USING (occurrence_key)
WHERE log.task_definition_key <> o.task_definition_key
UNION ALL
SELECT change_key, 'wrong_date', occurrence_key
FROM fact_status_change
WHERE change_date_key <> strftime(changed_at, '%Y%m%d')::INT
