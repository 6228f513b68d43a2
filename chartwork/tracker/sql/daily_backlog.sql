WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
), work AS (
    SELECT department,
           (SELECT day FROM days WHERE key = assigned_date_key) AS assigned,
           (SELECT day FROM days WHERE key = completed_date_key) AS completed
    FROM fact_task_occurrence
    LEFT JOIN dim_person ON person_key = assignee_person_key
)
SELECT department, day AS backlog_date, count(*) FILTER (assigned = day) AS opened,
       count(*) FILTER (completed = day) AS closed,
       count(*) FILTER (completed IS NULL OR completed > day) AS open_count
FROM work
JOIN days ON day >= assigned
WHERE day <= '2025-09-30' AND (completed IS NULL OR completed >= assigned)
GROUP BY ALL
