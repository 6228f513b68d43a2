SELECT p.id AS patient_id, name, telecom,
       (SELECT max(encounter_date) FROM encounter AS e
        WHERE e.patient_id = p.id AND e.status = 'finished') AS last_finished_at,
       count(DISTINCT r.id) AS active_requests
FROM patient AS p
JOIN medication_request AS r ON r.patient_id = p.id AND r.status = 'active'
WHERE p.active AND NOT EXISTS (
    FROM encounter AS e
    WHERE e.patient_id = p.id
      AND ((e.status = 'finished' AND encounter_date >= '2025-01-01')
           OR (e.status = 'planned' AND encounter_date >= '2026-01-01'))
)
GROUP BY p.id, name, telecom
