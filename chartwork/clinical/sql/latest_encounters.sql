SELECT DISTINCT ON (patient_id) patient_id, encounter_date, status
FROM encounter
WHERE patient_id IS NOT NULL
ORDER BY patient_id, encounter_date DESC NULLS LAST, id
