WITH history (patient_id, kind, record_id, happened_at, label) AS (
    SELECT patient_id, 'encounter', id, encounter_date, status FROM encounter
    UNION
    SELECT patient_id, 'observation', id, recorded_at, type FROM observation
    UNION
    SELECT patient_id, 'medication_request', id, created_at, medication_name FROM medication_request
)
SELECT patient_id, row_number() OVER in_order AS seq, kind, record_id, happened_at, label,
       lag(happened_at) OVER in_order AS previous_at
FROM history
WHERE patient_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW in_order AS (PARTITION BY patient_id ORDER BY happened_at, kind, record_id)
