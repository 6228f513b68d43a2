SELECT row_number() OVER (ORDER BY count(DISTINCT id) DESC, medication_name)::INT AS place,
       medication_name
FROM medication_request
WHERE medication_name IS NOT NULL
GROUP BY medication_name
QUALIFY place <= 3
