WITH keys (table_name, row_key) AS (
    SELECT 'patient', id FROM patient
    UNION ALL SELECT 'practitioner', id FROM practitioner
    UNION ALL SELECT 'encounter', id FROM encounter
    UNION ALL SELECT 'observation', id FROM observation
    UNION ALL SELECT 'medication_request', id FROM medication_request
    UNION ALL SELECT 'dim_person', person_key::TEXT FROM dim_person
    UNION ALL SELECT 'dim_task_definition', task_definition_key::TEXT FROM dim_task_definition
    UNION ALL SELECT 'fact_task_occurrence', occurrence_key::TEXT FROM fact_task_occurrence
    UNION ALL SELECT 'fact_status_change', change_key::TEXT FROM fact_status_change
)
SELECT table_name, row_key, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING row_key IS NULL OR count(*) > 1
