SELECT DISTINCT *
FROM patient
WHERE id IN (SELECT patient_id FROM medication_request EXCEPT SELECT patient_id FROM encounter)
