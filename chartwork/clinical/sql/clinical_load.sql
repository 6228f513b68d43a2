WITH registered AS (
    SELECT 'patient' AS table_name, id, identifier, created_at,
           CASE WHEN identifier IS NULL OR name IS NULL THEN 'missing_value'
                WHEN length(gender) > 10
                  OR greatest(length(identifier), length(name), length(telecom)) > 255 THEN 'too_long'
           END AS fault
    FROM patient
    UNION
    SELECT 'practitioner', id, identifier, created_at,
           CASE WHEN identifier IS NULL OR name IS NULL THEN 'missing_value'
                WHEN greatest(length(identifier), length(name), length(telecom), length(specialty))
                     > 255 THEN 'too_long'
           END
    FROM practitioner
), people AS (
    SELECT table_name, id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY table_name, identifier, fault
                                        ORDER BY created_at NULLS LAST, id) > 1
                     THEN 'duplicate_identifier'
                ELSE 'loaded'
           END AS outcome
    FROM registered
), patients AS (
    SELECT id FROM people WHERE table_name = 'patient' AND outcome = 'loaded'
), practitioners AS (
    SELECT id FROM people WHERE table_name = 'practitioner' AND outcome = 'loaded'
), visits AS (
    SELECT 'encounter' AS table_name, id,
           CASE WHEN patient_id IS NULL OR status IS NULL THEN 'missing_value'
                WHEN length(status) > 50 THEN 'too_long'
                WHEN patient_id NOT IN (FROM patients)
                  OR (practitioner_id IS NOT NULL AND practitioner_id NOT IN (FROM practitioners))
                     THEN 'missing_parent'
                ELSE 'loaded'
           END AS outcome
    FROM encounter
)
SELECT * FROM people
UNION
SELECT * FROM visits
UNION
SELECT 'observation', id,
       CASE WHEN patient_id IS NULL OR type IS NULL OR value IS NULL THEN 'missing_value'
            WHEN length(type) > 255 OR length(value) > 255 OR length(unit) > 50 THEN 'too_long'
            WHEN patient_id NOT IN (FROM patients)
              OR (encounter_id IS NOT NULL
                  AND encounter_id NOT IN (SELECT id FROM visits WHERE outcome = 'loaded'))
                 THEN 'missing_parent'
            ELSE 'loaded'
       END
FROM observation
UNION
SELECT 'medication_request', id,
       CASE WHEN patient_id IS NULL OR practitioner_id IS NULL OR medication_name IS NULL
              OR status IS NULL THEN 'missing_value'
            WHEN length(medication_name) > 255 OR length(dosage) > 255 OR length(status) > 50
                 THEN 'too_long'
            WHEN patient_id NOT IN (FROM patients) OR practitioner_id NOT IN (FROM practitioners)
                 THEN 'missing_parent'
            ELSE 'loaded'
       END
FROM medication_request
