SELECT patient_id, type AS observation_type, value, unit, recorded_at,
       lead(value) OVER newest_first AS previous_value,
       lead(recorded_at) OVER newest_first AS previous_at,
       count(*) OVER (PARTITION BY patient_id, type) AS reading_count
FROM (SELECT DISTINCT * FROM observation)
WHERE patient_id IS NOT NULL AND type IS NOT NULL AND recorded_at IS NOT NULL
WINDOW newest_first AS (PARTITION BY patient_id, type ORDER BY recorded_at DESC, id)
QUALIFY row_number() OVER newest_first = 1
