SELECT DISTINCT *
FROM observation
WHERE patient_id IN (SELECT id FROM patient)
  AND (encounter_id IS NULL OR encounter_id IN (SELECT id FROM encounter))
  AND length(type) <= 255 AND length(value) <= 255 AND coalesce(length(unit), 0) <= 50
