SELECT DISTINCT *
FROM practitioner
WHERE NOT EXISTS (FROM medication_request AS r WHERE r.practitioner_id = practitioner.id)
