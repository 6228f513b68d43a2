SELECT 'person' AS dimension, person_id AS business_key,
       row_number() OVER (ORDER BY person_id) AS surrogate_key,
       arg_min(first_name || ' ' || last_name, change_id) AS label, true AS default_flag,
       NULL AS priority
FROM person_feed
WHERE person_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND effective_date IS NOT NULL AND length(person_id) <= 64 AND coalesce(length(email), 0) <= 150
  AND greatest(length(first_name), length(last_name), length(department), length(role_title)) <= 100
GROUP BY person_id
UNION ALL
SELECT 'task', task_code, row_number() OVER (ORDER BY task_code), arg_min(task_title, change_id), true,
       arg_min(coalesce(priority, 'normal'), change_id)
FROM task_feed
WHERE length(task_code) <= 100 AND length(task_title) <= 255 AND max_occurrences > 0
  AND cadence IN ('once', 'daily', 'weekly', 'monthly')
  AND coalesce(priority, 'normal') IN ('low', 'normal', 'high', 'critical')
GROUP BY task_code
UNION ALL
VALUES ('status', 'not_started', 1, 'Not Started', false, NULL),
       ('status', 'in_progress', 2, 'In Progress', false, NULL),
       ('status', 'completed', 3, 'Completed', false, NULL)
