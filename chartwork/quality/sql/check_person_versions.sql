WITH versions AS (
    SELECT *, count(*) OVER person AS version_count,
           count(*) FILTER (is_current) OVER person AS current_count,
           (SELECT min(effective_date) FROM dim_person AS later
            WHERE later.person_id = v.person_id AND later.effective_date > v.effective_date) AS next_day
    FROM dim_person AS v
    WINDOW person AS (PARTITION BY person_id)
)
SELECT person_id, 'no_current' AS violation, version_count FROM versions WHERE current_count = 0
UNION
SELECT person_id, 'several_current', version_count FROM versions WHERE current_count > 1
UNION
SELECT person_id, 'sentinel', version_count
FROM versions WHERE is_current <> (expiry_date = '9999-12-31')
UNION
SELECT person_id, 'overlap', version_count FROM versions WHERE expiry_date >= next_day
UNION
SELECT person_id, 'gap', version_count FROM versions WHERE expiry_date < next_day - 1
