SELECT DISTINCT o.id AS observation_id, encounter_id, e.patient_id, practitioner_id, encounter_date,
       type AS observation_type, value, recorded_at
FROM observation AS o
JOIN encounter AS e ON e.id = o.encounter_id
WHERE recorded_at BETWEEN encounter_date AND encounter_date + INTERVAL 24 HOUR
