WITH tasks AS (
    SELECT task_code, if(cadence = 'once', 1, max_occurrences)::BIGINT AS expected_count,
           count(occurrence_key) AS stored_count,
           coalesce(list(DISTINCT occurrence_index)
                        FILTER (occurrence_index BETWEEN 1 AND if(cadence = 'once', 1, max_occurrences)),
                    []) AS covered
    FROM dim_task_definition
    LEFT JOIN fact_task_occurrence USING (task_definition_key)
    WHERE max_occurrences > 0 AND cadence IN ('once', 'daily', 'weekly', 'monthly')
    GROUP BY ALL
)
SELECT task_code, expected_count, stored_count, expected_count - len(covered) AS missing_count,
       [i FOR i IN range(1, len(covered) + 2)
          IF i <= expected_count AND NOT list_contains(covered, i)][1]::INT AS first_missing,
       stored_count - len(covered) AS surplus_count
FROM tasks
WHERE missing_count > 0 OR surplus_count > 0
