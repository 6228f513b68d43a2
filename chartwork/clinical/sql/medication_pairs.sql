WITH taken AS (
    SELECT medication_name, patient_id, count(*) OVER (PARTITION BY medication_name) AS patients
    FROM medication_request
    WHERE medication_name IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY medication_name, patient_id
)
SELECT a.medication_name AS medication_a, b.medication_name AS medication_b,
       count(*) AS patient_count,
       count(*) * (SELECT count(DISTINCT patient_id) FROM taken) / (a.patients * b.patients) AS lift
FROM taken AS a
JOIN taken AS b ON a.patient_id = b.patient_id AND a.medication_name < b.medication_name
GROUP BY medication_a, medication_b, a.patients, b.patients
HAVING count(*) >= 3
