WITH work AS (
    SELECT practitioner_id, strftime(encounter_date, '%Y-%m') AS month, id AS visit, status,
           patient_id,
           strftime(min(encounter_date) OVER (PARTITION BY practitioner_id, patient_id), '%Y-%m')
               AS first_month
    FROM encounter
    UNION ALL BY NAME
    SELECT practitioner_id, strftime(created_at, '%Y-%m') AS month, id AS request
    FROM medication_request
)
SELECT practitioner_id, month, specialty,
       count(DISTINCT visit) AS encounter_count,
       count(DISTINCT visit) FILTER (status = 'cancelled') AS cancelled_count,
       count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (month = first_month) AS new_patient_count,
       count(DISTINCT request) AS request_count
FROM work
JOIN practitioner ON id = practitioner_id
WHERE month IS NOT NULL
GROUP BY ALL
