SELECT DISTINCT ON (r.id)
       r.id AS request_id, r.patient_id, e.id AS encounter_id, e.encounter_date,
       (r.created_at::DATE - e.encounter_date::DATE)::INT AS days_since,
       CASE WHEN e.id IS NOT NULL THEN coalesce(r.practitioner_id = e.practitioner_id, false) END
           AS same_practitioner
FROM medication_request AS r
LEFT JOIN encounter AS e ON e.patient_id = r.patient_id AND e.encounter_date <= r.created_at
ORDER BY r.id, e.encounter_date DESC, e.id
