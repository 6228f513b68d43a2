WITH log AS (
    FROM fact_status_change WHERE to_status_key IN (1, 2, 3)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at),
                                  INTERVAL 1 MONTH)) AS began
    FROM log
), standing AS (
    SELECT began, arg_max(to_status_key, (changed_at, change_key)) AS status
    FROM months
    JOIN log ON changed_at < began + INTERVAL 1 MONTH
    GROUP BY began, occurrence_key
)
SELECT strftime(began, '%Y-%m') AS month, count(*) FILTER (status = 1) AS not_started,
       count(*) FILTER (status = 2) AS in_progress, count(*) FILTER (status = 3) AS completed
FROM standing
GROUP BY began
