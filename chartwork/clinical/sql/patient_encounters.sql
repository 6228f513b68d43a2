SELECT patient_id, status, encounter_date
FROM (SELECT DISTINCT * FROM encounter)
WHERE patient_id = '7b1d0c52-3e9a-4f60-8a14-5d2c9e07b3f1'
