WITH limits AS (
    SELECT max_length, unnest(names) AS column_name
    FROM (VALUES
        (10, ['gender']),
        (20, ['person_status', 'cadence', 'priority']),
        (50, ['status', 'unit', 'status_code']),
        (64, ['person_id']),
        (100, ['first_name', 'last_name', 'department', 'role_title', 'task_code', 'occurrence_id']),
        (150, ['email']),
        (255, ['identifier', 'name', 'telecom', 'specialty', 'type', 'value', 'medication_name',
               'dosage', 'task_title'])
    ) AS declared (max_length, names)
), everything AS (
    SELECT 'patient' AS table_name, id AS row_key, * FROM patient
    UNION ALL BY NAME SELECT 'practitioner' AS table_name, id AS row_key, * FROM practitioner
    UNION ALL BY NAME SELECT 'encounter' AS table_name, id AS row_key, * FROM encounter
    UNION ALL BY NAME SELECT 'observation' AS table_name, id AS row_key, * FROM observation
    UNION ALL BY NAME
    SELECT 'medication_request' AS table_name, id AS row_key, * FROM medication_request
    UNION ALL BY NAME SELECT 'dim_person' AS table_name, person_key AS row_key, * FROM dim_person
    UNION ALL BY NAME
    SELECT 'dim_task_definition' AS table_name, task_definition_key AS row_key, *
    FROM dim_task_definition
    UNION ALL BY NAME
    SELECT 'fact_task_occurrence' AS table_name, occurrence_key AS row_key, * FROM fact_task_occurrence
    UNION ALL BY NAME SELECT 'person_feed' AS table_name, change_id AS row_key, * FROM person_feed
    UNION ALL BY NAME SELECT 'task_feed' AS table_name, change_id AS row_key, * FROM task_feed
    UNION ALL BY NAME SELECT 'status_feed' AS table_name, event_id AS row_key, * FROM status_feed
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::TEXT FROM everything)
    ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE cell
)
SELECT DISTINCT table_name, column_name, row_key, length(cell)::INT AS actual_length, max_length
FROM cells
JOIN limits USING (column_name)
WHERE length(cell) > max_length
