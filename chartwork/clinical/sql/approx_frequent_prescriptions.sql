SELECT medication_name, dosage, count(DISTINCT id) AS request_estimate
FROM medication_request
WHERE medication_name IS NOT NULL AND dosage IS NOT NULL
GROUP BY medication_name, dosage
QUALIFY request_estimate >= 0.005 * sum(request_estimate) OVER ()
