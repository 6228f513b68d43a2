-- The end state by business keys. A person whom the feed touches has an unbroken timeline afterwards,
-- so they can be assigned on any day from their earliest version on.
WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
), fed_people AS (
    SELECT person_id, effective_date
    FROM person_feed
    WHERE length(person_id) <= 64 AND length(first_name) <= 100 AND length(last_name) <= 100
      AND effective_date IS NOT NULL AND coalesce(length(email), 0) <= 150
      AND greatest(length(department), length(role_title), 0) <= 100
      AND coalesce(person_status, 'active') IN ('active', 'inactive', 'suspended')
), assignable AS (
    SELECT *, DATE '9999-12-31' AS expiry_date FROM fed_people
    UNION ALL
    SELECT person_id, effective_date,
           if(person_id IN (SELECT person_id FROM fed_people), DATE '9999-12-31', expiry_date)
    FROM dim_person
), edits AS (
    FROM task_feed
    WHERE length(task_code) <= 100 AND length(task_title) <= 255 AND max_occurrences > 0
      AND cadence IN ('once', 'daily', 'weekly', 'monthly')
      AND coalesce(priority, 'normal') IN ('low', 'normal', 'high', 'critical')
    QUALIFY row_number() OVER (PARTITION BY task_code ORDER BY change_id DESC) = 1
), steps AS (
    SELECT *, unnest(range(if(cadence = 'once', 1, max_occurrences)))::INT AS step,
           EXISTS (FROM assignable WHERE person_id = assignee_person_id
                   AND logged_at::DATE BETWEEN effective_date AND expiry_date) AS is_assigned
    FROM edits
    WHERE is_active IS NOT false AND start_date IS NOT NULL AND max_occurrences <= 32767
      AND length(printf('%s-OCC-%02d', task_code, if(cadence = 'once', 1, max_occurrences))) <= 100
), occurrences AS (
    SELECT occurrence_id, task_code, coalesce(edits.task_title, task.task_title) AS task_title,
           person_id AS assignee_person_id, status_key, assigned_date_key, due_date_key,
           completed_date_key
    FROM fact_task_occurrence
    LEFT JOIN dim_task_definition AS task USING (task_definition_key)
    LEFT JOIN edits USING (task_code)
    LEFT JOIN dim_person ON person_key = assignee_person_key
    UNION ALL
    SELECT printf('%s-OCC-%02d', task_code, step + 1) AS planned_id, task_code, task_title,
           if(is_assigned, assignee_person_id, NULL), 1,
           (SELECT key FROM days WHERE is_assigned AND day = logged_at::DATE),
           (SELECT key FROM days
            WHERE day = start_date + CASE cadence WHEN 'monthly' THEN to_months(step)
                                                  WHEN 'weekly' THEN to_weeks(step)
                                                  ELSE to_days(step) END),
           NULL
    FROM steps
    WHERE planned_id NOT IN (SELECT occurrence_id FROM fact_task_occurrence)
), stored_log AS (
    SELECT occurrence_id, changed_at, change_key AS serial, to_status_key, true AS is_stored
    FROM fact_status_change JOIN fact_task_occurrence USING (occurrence_key)
), log AS (
    FROM (
        FROM stored_log
        UNION
        SELECT occurrence_id, changed_at, event_id,
               list_position(['not_started', 'in_progress', 'completed'], status_code), false
        FROM status_feed AS events
        WHERE status_code IN ('not_started', 'in_progress', 'completed') AND changed_at IS NOT NULL
          AND NOT EXISTS (FROM stored_log WHERE occurrence_id = events.occurrence_id
                          AND changed_at >= events.changed_at)
    )
    QUALIFY is_stored OR to_status_key IS DISTINCT FROM
            lag(to_status_key) OVER (PARTITION BY occurrence_id ORDER BY changed_at, serial)
), logged AS (
    SELECT occurrence_id, count(*) AS log_rows,
           max({'time': changed_at, 'serial': serial, 'status': to_status_key})
               FILTER (to_status_key IN (1, 2, 3)) AS latest
    FROM log
    GROUP BY occurrence_id
), refreshed AS (
    SELECT * REPLACE (
        coalesce(latest.status, status_key) AS status_key,
        if(latest IS NULL, completed_date_key,
           (SELECT key FROM days WHERE latest.status = 3 AND day = latest.time::DATE))
            AS completed_date_key
    )
    FROM occurrences LEFT JOIN logged USING (occurrence_id)
)
SELECT occurrence_id, task_code, task_title, assignee_person_id, status_key, due_date_key,
       completed_date_key,
       if(done.day < due.day, 0, done.day - due.day)::INT AS days_to_complete,
       if(done.day < assigned.day, 0, done.day - assigned.day)::INT AS days_from_assignment,
       due.day IS NOT NULL AND coalesce(done.day, DATE '2026-01-01') > due.day AS is_overdue,
       coalesce(log_rows, 0) AS log_rows
FROM refreshed
LEFT JOIN days AS assigned ON assigned.key = assigned_date_key
LEFT JOIN days AS due ON due.key = due_date_key
LEFT JOIN days AS done ON done.key = completed_date_key
