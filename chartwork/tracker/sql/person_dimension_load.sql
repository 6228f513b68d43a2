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
)
SELECT person_id, effective_date,
       coalesce(kept.person_key,
                (SELECT coalesce(max(person_key), 0) FROM dim_person)
                + row_number() OVER (PARTITION BY kept.person_key ORDER BY person_id, effective_date))
           AS person_key,
       kept.person_key AS stored_key,
       first_name, last_name, email, department, role_title, person_status,
       if(rebuilt, coalesce(lead(effective_date) OVER versions - 1, DATE '9999-12-31'),
          expiry_date)::TEXT AS expiry_date,
       if(rebuilt, lead(effective_date) OVER versions IS NULL, is_current) AS is_current
FROM kept
WINDOW versions AS (PARTITION BY person_id ORDER BY effective_date)
