WITH lists AS (
    SELECT practitioner_id, patient_id, count(*) OVER (PARTITION BY practitioner_id) AS patients
    FROM encounter
    WHERE practitioner_id IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY practitioner_id, patient_id
)
SELECT a.practitioner_id AS practitioner_a, b.practitioner_id AS practitioner_b,
       count(*) AS shared_patients, count(*) / (a.patients + b.patients - count(*)) AS overlap
FROM lists AS a
JOIN lists AS b ON a.patient_id = b.patient_id AND a.practitioner_id < b.practitioner_id
GROUP BY practitioner_a, practitioner_b, a.patients, b.patients
HAVING count(*) >= 2
