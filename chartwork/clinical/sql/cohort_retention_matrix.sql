WITH cohorts AS (
    SELECT patient_id, date_trunc('month', min(encounter_date)) AS began
    FROM encounter
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
    GROUP BY patient_id
), sizes AS (
    SELECT began, count(*) AS cohort_size FROM cohorts GROUP BY began
)
SELECT strftime(began, '%Y-%m') AS cohort_month,
       date_diff('month', began, encounter_date)::INT AS month_offset,
       count(DISTINCT patient_id) AS patient_count,
       cohort_size,
       count(DISTINCT patient_id) / cohort_size AS retained_share
FROM encounter
JOIN cohorts USING (patient_id)
JOIN sizes USING (began)
WHERE encounter_date IS NOT NULL
GROUP BY cohort_month, month_offset, cohort_size
