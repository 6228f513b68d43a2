WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS key, day::DATE AS day,
           count(*) FILTER (isodow(day) <= 5) OVER (ORDER BY day) AS working_days
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
), finished AS (
    SELECT department, (year(due.day) + (month(due.day) >= 7)::INT)::INT AS fiscal_year,
           [3, 4, 1, 2][quarter(due.day)] AS fiscal_quarter, (done.day - due.day)::INT AS lateness,
           greatest(done.working_days - due.working_days, 0) AS late_days
    FROM fact_task_occurrence
    JOIN days AS due ON due.key = due_date_key
    JOIN days AS done ON done.key = completed_date_key
    LEFT JOIN dim_person ON person_key = assignee_person_key
    WHERE status_key = 3
)
SELECT department, fiscal_year, fiscal_quarter, count(*) AS completed_count,
       count(*) FILTER (lateness <= 0) AS on_time_count, avg(lateness) AS mean_lateness,
       list(lateness ORDER BY lateness)[(9 * count(*) + 9) // 10] AS p90_lateness,
       sum(late_days)::BIGINT AS late_working_days
FROM finished
GROUP BY ALL
