SELECT patient_id, type AS observation_type, value, unit, recorded_at AS recorded_date
FROM (SELECT DISTINCT * FROM observation)
WHERE patient_id = '7b1d0c52-3e9a-4f60-8a14-5d2c9e07b3f1'
