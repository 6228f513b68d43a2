WITH keys (table_name, row_key, business_key) AS (
    SELECT 'patient', id, identifier FROM patient
    UNION SELECT 'practitioner', id, identifier FROM practitioner
    UNION SELECT 'dim_person', person_key::TEXT, effective_date || ' ' || person_id FROM dim_person
    UNION SELECT 'dim_task_definition', task_definition_key::TEXT, task_code FROM dim_task_definition
    UNION SELECT 'fact_task_occurrence', occurrence_key::TEXT, occurrence_id FROM fact_task_occurrence
)
SELECT table_name, row_key, count(*) OVER (PARTITION BY table_name, business_key) AS sharers
FROM keys
WHERE business_key IS NOT NULL
QUALIFY sharers > 1
