WITH visits AS (
    SELECT *, min(encounter_date) OVER (PARTITION BY patient_id) AS began
    FROM encounter
    WHERE patient_id IS NOT NULL
)
SELECT 'active_patients' AS report, count(DISTINCT id) AS row_count FROM patient WHERE active
UNION ALL
SELECT 'patient_encounters', count(DISTINCT id)
FROM encounter WHERE patient_id = '7b1d0c52-3e9a-4f60-8a14-5d2c9e07b3f1'
UNION ALL
SELECT 'patient_observations', count(DISTINCT id)
FROM observation WHERE patient_id = '7b1d0c52-3e9a-4f60-8a14-5d2c9e07b3f1'
UNION ALL
SELECT 'latest_encounters', count(DISTINCT patient_id) FROM visits
UNION ALL
SELECT 'multi_practitioner_patients', count(*)
FROM (SELECT 1 FROM visits GROUP BY patient_id HAVING min(practitioner_id) < max(practitioner_id))
UNION ALL
SELECT 'top_medications', least(3, count(DISTINCT medication_name)) FROM medication_request
UNION ALL
SELECT 'non_prescribers', count(*)
FROM (SELECT id FROM practitioner EXCEPT SELECT practitioner_id FROM medication_request)
UNION ALL
SELECT 'avg_encounters', 1
UNION ALL
SELECT 'requests_without_encounter', count(DISTINCT id)
FROM medication_request
WHERE patient_id IN (SELECT id FROM patient EXCEPT SELECT patient_id FROM visits)
UNION ALL
SELECT 'cohort_retention', count(DISTINCT strftime(began, '%Y-%m'))
FROM visits WHERE encounter_date > began AND encounter_date <= began + INTERVAL 6 MONTH
