WITH taken AS (
    SELECT *, row_number() OVER history AS seat,
           status_code IS DISTINCT FROM lag(status_code) OVER history AS differs
    FROM (SELECT DISTINCT * FROM status_feed)
    WHERE occurrence_id IS NOT NULL AND changed_at IS NOT NULL
      AND status_code IN ('not_started', 'in_progress', 'completed')
    WINDOW history AS (PARTITION BY occurrence_id ORDER BY changed_at, event_id)
), judged AS (
    SELECT *,
           coalesce(seat > min(seat) FILTER (status_code = 'completed')
                               OVER (PARTITION BY occurrence_id), false) AS refused
    FROM taken
)
SELECT occurrence_id,
       arg_max(status_code, seat) FILTER (differs AND NOT refused) AS status_code,
       max(changed_at) FILTER (differs AND NOT refused) AS status_since,
       count(*) FILTER (differs AND NOT refused) AS transition_count,
       count(*) FILTER (refused) AS refused_count
FROM judged
GROUP BY occurrence_id
