WITH counted AS (
    SELECT strftime(created_at, '%Y-%m') AS month, medication_name, count(DISTINCT id) AS request_count
    FROM medication_request
    WHERE created_at IS NOT NULL AND medication_name IS NOT NULL
    GROUP BY ALL
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY request_count DESC, medication_name)::INT AS place,
       medication_name, request_count
FROM counted
QUALIFY place <= 3
