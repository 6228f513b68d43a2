WITH judged AS (
    SELECT task_definition_key, occurrence_id, status_key = 3 AND NOT is_overdue AS on_time,
           row_number() OVER (PARTITION BY task_definition_key
                              ORDER BY occurrence_index, occurrence_key) AS seat
    FROM fact_task_occurrence
), streaks AS (
    SELECT task_definition_key, count(*) AS length, min(seat) AS began,
           arg_min(occurrence_id, seat) AS start_id
    FROM (SELECT *, seat - row_number() OVER (PARTITION BY task_definition_key ORDER BY seat) AS run
          FROM judged WHERE on_time)
    GROUP BY task_definition_key, run
)
SELECT task_code, count(length) AS streak_count, coalesce(max(length), 0) AS longest_streak,
       first(start_id ORDER BY length DESC, began) AS longest_start_id
FROM dim_task_definition
SEMI JOIN judged USING (task_definition_key)
LEFT JOIN streaks USING (task_definition_key)
WHERE cadence IN ('daily', 'weekly', 'monthly')
GROUP BY task_code
