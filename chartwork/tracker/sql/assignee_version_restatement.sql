WITH winners AS (
    SELECT * REPLACE (coalesce(person_status, 'active') AS person_status)
    FROM person_feed
    WHERE length(person_id) <= 64 AND length(first_name) <= 100 AND length(last_name) <= 100
      AND effective_date IS NOT NULL AND coalesce(length(email), 0) <= 150
      AND greatest(length(department), length(role_title), 0) <= 100
      AND coalesce(person_status, 'active') IN ('active', 'inactive', 'suspended')
    QUALIFY row_number() OVER (PARTITION BY person_id, effective_date ORDER BY change_id DESC) = 1
), merged AS (
    SELECT winners.*, person_key FROM winners LEFT JOIN dim_person USING (person_id, effective_date)
    UNION ALL BY NAME
    SELECT * FROM dim_person ANTI JOIN winners USING (person_id, effective_date)
), kept AS (
    SELECT *, person_id IN (SELECT person_id FROM winners) AS rebuilt,
           [first_name, last_name, email, department, role_title, person_status] AS tracked
    FROM merged
    QUALIFY person_key IS NOT NULL
         OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY person_id ORDER BY effective_date)
), used AS (
    SELECT person_key FROM dim_person
    UNION SELECT assignee_person_key FROM fact_task_occurrence
    UNION SELECT changed_by_person_key FROM fact_status_change
), versions AS (
    SELECT person_id, effective_date, department,
           coalesce(person_key,
                    (SELECT coalesce(max(person_key), 0) FROM used)
                    + row_number() OVER (PARTITION BY person_key ORDER BY person_id, effective_date))
               AS version_key,
           if(rebuilt, lead(effective_date - 1, 1, DATE '9999-12-31')
                           OVER (PARTITION BY person_id ORDER BY effective_date), expiry_date) AS last_day
    FROM kept
), calendar AS (
    SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS assigned_date_key
    FROM range(DATE '2020-01-01', DATE '2036-01-01', INTERVAL 1 DAY) AS days (day)
)
SELECT occurrence_key, old.person_id, old.person_key AS old_person_key, old.department AS old_department,
       version_key AS assignee_person_key, versions.effective_date, versions.department
FROM fact_task_occurrence AS fact
JOIN calendar USING (assigned_date_key)
JOIN dim_person AS old ON old.person_key = fact.assignee_person_key
JOIN versions ON versions.person_id = old.person_id AND day BETWEEN versions.effective_date AND last_day
QUALIFY row_number() OVER (PARTITION BY occurrence_key ORDER BY versions.effective_date DESC, version_key DESC) = 1
    AND version_key <> old.person_key
