WITH visits AS (
    SELECT patient_id, encounter_date, min(encounter_date) OVER (PARTITION BY patient_id) AS began
    FROM encounter
    WHERE patient_id IS NOT NULL
)
SELECT strftime(began, '%Y-%m') AS first_encounter_date_month,
       count(DISTINCT patient_id) AS continuous_visitor_patients
FROM visits
WHERE encounter_date > began AND encounter_date <= began + INTERVAL 6 MONTH
GROUP BY ALL
