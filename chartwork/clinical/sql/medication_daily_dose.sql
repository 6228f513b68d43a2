WITH doses AS (
    SELECT DISTINCT *,
           translate(trim(dosage, ' '), 'ACDEGILMNOTWY', 'acdegilmnotwy') AS wording,
           CASE WHEN regexp_full_match(wording, '[0-9]{1,6}(\.[0-9]{1,3})? ?mg (once|twice) daily')
                THEN TRY_CAST(split_part(wording, 'mg', 1) AS DECIMAL(12, 3))
                     * if(wording LIKE '%twice%', 2, 1)
           END AS dose
    FROM medication_request
    WHERE status = 'active' AND patient_id IS NOT NULL AND medication_name IS NOT NULL
)
SELECT patient_id, medication_name, sum(dose)::DECIMAL(18, 3) AS daily_mg, count(*) AS request_count,
       count(*) - count(dose) AS unreadable_count, count(DISTINCT practitioner_id) AS prescriber_count
FROM doses
GROUP BY ALL
