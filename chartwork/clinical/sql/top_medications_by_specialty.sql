WITH counted AS (
    SELECT specialty, medication_name, count(DISTINCT r.id) AS request_count,
           count(DISTINCT practitioner_id) AS prescriber_count
    FROM medication_request AS r
    JOIN practitioner AS p ON p.id = r.practitioner_id
    WHERE specialty IS NOT NULL AND medication_name IS NOT NULL
    GROUP BY ALL
)
SELECT specialty,
       row_number() OVER (PARTITION BY specialty ORDER BY request_count DESC, medication_name)::INT
           AS place,
       medication_name, request_count, prescriber_count,
       request_count / sum(request_count) OVER (PARTITION BY specialty) AS share
FROM counted
QUALIFY place <= 3
