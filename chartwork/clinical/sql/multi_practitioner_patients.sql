SELECT DISTINCT patient_id
FROM encounter AS one
JOIN encounter AS other USING (patient_id)
WHERE one.practitioner_id <> other.practitioner_id
