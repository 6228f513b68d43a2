SELECT p.id AS patient_id,
       (SELECT count(DISTINCT id) FROM encounter WHERE patient_id = p.id) AS encounter_count,
       (SELECT count(DISTINCT practitioner_id) FROM encounter WHERE patient_id = p.id)
           AS practitioner_count,
       (SELECT min(encounter_date) FROM encounter WHERE patient_id = p.id) AS first_encounter,
       (SELECT max(encounter_date) FROM encounter WHERE patient_id = p.id) AS last_encounter,
       (SELECT count(DISTINCT id) FROM observation WHERE patient_id = p.id) AS observation_count,
       (SELECT max(recorded_at) FROM observation WHERE patient_id = p.id) AS last_observation,
       (SELECT count(DISTINCT id) FROM medication_request WHERE patient_id = p.id) AS request_count,
       (SELECT count(DISTINCT medication_name) FROM medication_request
        WHERE patient_id = p.id AND status = 'active') AS active_medications
FROM (SELECT DISTINCT id FROM patient) AS p
