SELECT DISTINCT
    p.*,
    r.id AS request_id,
    r.patient_id AS request_patient_id,
    r.practitioner_id AS request_practitioner_id,
    r.medication_name AS request_medication_name,
    r.dosage AS request_dosage,
    r.status AS request_status,
    r.created_at AS request_created_at
FROM medication_request AS r
JOIN patient AS p ON p.id = r.patient_id
WHERE NOT EXISTS (FROM encounter AS e WHERE e.patient_id = p.id)
