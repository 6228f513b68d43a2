WITH required (table_name, row_key, cells) AS (
    SELECT 'patient', id, MAP {'identifier': identifier, 'name': name} FROM patient
    UNION ALL
    SELECT 'practitioner', id, MAP {'identifier': identifier, 'name': name} FROM practitioner
    UNION ALL
    SELECT 'encounter', id, MAP {'patient_id': patient_id, 'status': status} FROM encounter
    UNION ALL
    SELECT 'observation', id, MAP {'patient_id': patient_id, 'type': type, 'value': value}
    FROM observation
    UNION ALL
    SELECT 'medication_request', id,
           MAP {'patient_id': patient_id, 'practitioner_id': practitioner_id,
                'medication_name': medication_name, 'status': status}
    FROM medication_request
    UNION ALL
    SELECT 'person_feed', change_id::TEXT,
           MAP {'person_id': person_id, 'first_name': first_name, 'last_name': last_name,
                'effective_date': effective_date::TEXT}
    FROM person_feed
    UNION ALL
    SELECT 'task_feed', change_id::TEXT,
           MAP {'task_code': task_code, 'task_title': task_title, 'cadence': cadence,
                'max_occurrences': max_occurrences::TEXT}
    FROM task_feed
    UNION ALL
    SELECT 'status_feed', event_id::TEXT,
           MAP {'occurrence_id': occurrence_id, 'status_code': status_code,
                'changed_at': changed_at::TEXT}
    FROM status_feed
)
SELECT DISTINCT table_name, cell.key AS column_name, row_key
FROM (SELECT *, unnest(map_entries(cells)) AS cell FROM required)
WHERE cell.value IS NULL
