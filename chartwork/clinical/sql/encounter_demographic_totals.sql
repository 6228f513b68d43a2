WITH visits AS (
    SELECT DISTINCT
        e.id, e.patient_id, specialty, gender,
        CASE WHEN birth_date <= encounter_date::DATE THEN
            (year(encounter_date) - year(birth_date)
             - (strftime(encounter_date, '%m%d') < strftime(birth_date, '%m%d'))::INT) // 10 * 10
        END::INT AS age_band
    FROM encounter AS e
    LEFT JOIN patient AS p ON p.id = e.patient_id
    LEFT JOIN practitioner AS d ON d.id = e.practitioner_id
)
SELECT grouping(specialty, gender, age_band)::INT AS totalled, specialty, gender, age_band,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count
FROM visits
GROUP BY CUBE (specialty, gender, age_band)
HAVING count(*) > 0
