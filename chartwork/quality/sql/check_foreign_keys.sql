WITH pointers AS (
    UNPIVOT (
        SELECT 'encounter' AS table_name, id AS row_key, patient_id, practitioner_id FROM encounter
        UNION BY NAME
        SELECT 'observation' AS table_name, id AS row_key, patient_id, encounter_id FROM observation
        UNION BY NAME
        SELECT 'medication_request' AS table_name, id AS row_key, patient_id, practitioner_id
        FROM medication_request
        UNION BY NAME
        SELECT 'fact_task_occurrence' AS table_name, occurrence_key::TEXT AS row_key,
               COLUMNS('(definition|person|status|date)_key$')::TEXT
        FROM fact_task_occurrence
        UNION BY NAME
        SELECT 'fact_status_change' AS table_name, change_key::TEXT AS row_key,
               COLUMNS('(occurrence|definition|person|status|date)_key$')::TEXT
        FROM fact_status_change
    ) ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE missing_value
), parents (ending, key) AS (
    SELECT 'patient_id', id FROM patient
    UNION ALL SELECT 'practitioner_id', id FROM practitioner
    UNION ALL SELECT 'encounter_id', id FROM encounter
    UNION ALL SELECT 'task_definition_key', task_definition_key::TEXT FROM dim_task_definition
    UNION ALL SELECT 'occurrence_key', occurrence_key::TEXT FROM fact_task_occurrence
    UNION ALL SELECT 'person_key', person_key::TEXT FROM dim_person
    UNION ALL SELECT 'status_key', unnest(['1', '2', '3'])
    UNION ALL
    SELECT 'date_key', strftime(day, '%Y%m%d')
    FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS series (day)
)
SELECT table_name, column_name, row_key, missing_value
FROM pointers
WHERE NOT EXISTS (FROM parents WHERE key = missing_value AND ends_with(column_name, ending))
