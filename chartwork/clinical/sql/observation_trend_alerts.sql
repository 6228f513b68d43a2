WITH readings AS (
    SELECT DISTINCT *, TRY_CAST(value AS DECIMAL(24, 6)) AS exact
    FROM observation
    WHERE patient_id IS NOT NULL AND type IS NOT NULL AND unit IS NOT NULL
      AND recorded_at IS NOT NULL AND regexp_full_match(value, '[0-9]{1,9}(\.[0-9]{1,6})?')
), compared AS (
    SELECT *, sum(exact) OVER five_before AS total, count(*) OVER five_before AS available
    FROM readings
    WINDOW five_before AS (PARTITION BY patient_id, type, unit ORDER BY recorded_at, id
                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT id AS observation_id, patient_id, type AS observation_type, recorded_at,
       exact::DOUBLE AS reading, (total * 0.2)::DOUBLE AS baseline
FROM compared
WHERE available = 5 AND exact NOT BETWEEN total * 0.16 AND total * 0.24
