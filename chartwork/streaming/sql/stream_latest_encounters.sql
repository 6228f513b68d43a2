SELECT patient_id, id AS encounter_id, encounter_date, status,
       count(DISTINCT id) OVER (PARTITION BY patient_id) AS encounter_count,
       count(DISTINCT practitioner_id) OVER (PARTITION BY patient_id) AS practitioner_count
FROM encounter
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date DESC NULLS LAST, id) = 1
