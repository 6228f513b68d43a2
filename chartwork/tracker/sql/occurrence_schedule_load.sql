WITH winners AS (
    FROM task_feed
    WHERE length(task_code) <= 100 AND length(task_title) <= 255 AND max_occurrences > 0
      AND cadence IN ('once', 'daily', 'weekly', 'monthly')
      AND coalesce(priority, 'normal') IN ('low', 'normal', 'high', 'critical')
    QUALIFY row_number() OVER (PARTITION BY task_code ORDER BY change_id DESC) = 1
), steps AS (
    SELECT *, unnest(range(if(cadence = 'once', 1, max_occurrences)))::INT AS step
    FROM winners
    WHERE is_active IS NOT false AND start_date IS NOT NULL AND max_occurrences <= 32767
      AND length(printf('%s-OCC-%02d', task_code, if(cadence = 'once', 1, max_occurrences))) <= 100
), planned AS (
    SELECT *, printf('%s-OCC-%02d', task_code, step + 1) AS occurrence_id,
           start_date + CASE cadence WHEN 'monthly' THEN to_months(step)
                                     WHEN 'weekly' THEN to_weeks(step)
                                     ELSE to_days(step) END AS due,
           (SELECT arg_max(person_key, effective_date) FROM dim_person
            WHERE person_id = assignee_person_id
              AND logged_at::DATE BETWEEN effective_date AND expiry_date) AS assignee_person_key
    FROM steps
)
SELECT occurrence_id,
       (SELECT coalesce(max(occurrence_key), 0) FROM fact_task_occurrence)
           + row_number() OVER (ORDER BY task_definition_key NULLS LAST, task_code, step)
           AS occurrence_key,
       task_code, (step + 1)::SMALLINT AS occurrence_index, assignee_person_key, 1 AS status_key,
       CASE WHEN assignee_person_key IS NOT NULL AND year(logged_at) BETWEEN 2020 AND 2035
            THEN strftime(logged_at, '%Y%m%d')::INT END AS assigned_date_key,
       CASE WHEN year(due) BETWEEN 2020 AND 2035 THEN strftime(due, '%Y%m%d')::INT END AS due_date_key
FROM planned
LEFT JOIN dim_task_definition USING (task_code)
ANTI JOIN fact_task_occurrence USING (occurrence_id)
