WITH winners AS (
    SELECT task_code, task_title, task_description, cadence, max_occurrences,
           coalesce(priority, 'normal') AS priority, coalesce(is_active, true) AS is_active
    FROM task_feed
    WHERE length(task_code) <= 100 AND length(task_title) <= 255 AND max_occurrences > 0
      AND cadence IN ('once', 'daily', 'weekly', 'monthly')
      AND coalesce(priority, 'normal') IN ('low', 'normal', 'high', 'critical')
    QUALIFY row_number() OVER (PARTITION BY task_code ORDER BY change_id DESC) = 1
), changed AS (
    FROM winners
    EXCEPT
    SELECT * EXCLUDE (task_definition_key, created_on, updated_on) FROM dim_task_definition
)
SELECT task_code,
       coalesce(stored.task_definition_key,
                (SELECT coalesce(max(task_definition_key), 0) FROM dim_task_definition)
                + row_number() OVER (PARTITION BY stored.task_definition_key ORDER BY task_code))
           AS task_definition_key,
       changed.* EXCLUDE (task_code),
       coalesce(created_on, TIMESTAMP '2026-01-01') AS created_on,
       TIMESTAMP '2026-01-01' AS updated_on,
       if(stored.task_definition_key IS NULL, 'inserted', 'updated') AS action
FROM changed
LEFT JOIN dim_task_definition AS stored USING (task_code)
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM dim_task_definition ANTI JOIN changed USING (task_code)
