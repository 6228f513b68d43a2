WITH winners AS (
    SELECT DISTINCT ON (person_id, effective_date) person_id, effective_date, department, role_title
    FROM person_feed
    WHERE person_id IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY person_id, effective_date, change_id DESC
), kept AS (
    FROM winners
    QUALIFY [department, role_title] IS DISTINCT FROM
            lag([department, role_title]) OVER (PARTITION BY person_id ORDER BY effective_date)
)
SELECT *, coalesce(lead(effective_date) OVER versions - 1, DATE '9999-12-31')::TEXT AS expiry_date,
       lead(effective_date) OVER versions IS NULL AS is_current
FROM kept
WINDOW versions AS (PARTITION BY person_id ORDER BY effective_date)
