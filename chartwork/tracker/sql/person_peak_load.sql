WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
), work AS (
    SELECT person_id,
           (SELECT day FROM days WHERE key = assigned_date_key) AS assigned,
           coalesce((SELECT day FROM days WHERE key = completed_date_key), DATE '9999-12-31') AS ended
    FROM fact_task_occurrence
    JOIN dim_person ON person_key = assignee_person_key
), loads AS (
    SELECT person_id, day, count(*) AS held
    FROM work
    JOIN days ON day BETWEEN assigned AND ended
    WHERE day <= '2025-09-30'
    GROUP BY ALL
)
SELECT person_id, max(held) AS peak_load, first(day ORDER BY held DESC, day) AS peak_date,
       count(*) AS busy_days
FROM loads
GROUP BY person_id
