WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(effective_date)),
                                           max(effective_date), INTERVAL 1 MONTH))) AS month_end
    FROM dim_person
), members AS (
    SELECT department, month_end, person_id
    FROM months
    JOIN dim_person ON month_end BETWEEN effective_date AND expiry_date
    QUALIFY effective_date = max(effective_date) OVER (PARTITION BY month_end, person_id)
        AND person_status = 'active'
), presence AS (
    SELECT department, month_end, bool_or(is_now) AS is_member, bool_or(NOT is_now) AS was_member
    FROM (SELECT *, true AS is_now FROM members
          UNION ALL
          SELECT department, last_day(month_end + 1), person_id, false FROM members)
    GROUP BY department, month_end, person_id
)
SELECT department, month_end, count(*) FILTER (is_member) AS headcount,
       count(*) FILTER (NOT was_member) AS joined, count(*) FILTER (NOT is_member) AS departed
FROM presence
SEMI JOIN months USING (month_end)
GROUP BY ALL
