WITH usual AS (
    SELECT type, first(unit ORDER BY uses DESC, unit) AS usual_unit
    FROM (SELECT type, unit, count(DISTINCT id) AS uses
          FROM observation WHERE unit IS NOT NULL GROUP BY ALL)
    GROUP BY type
)
SELECT id AS observation_id, 'unusual_unit' AS violation
FROM observation JOIN usual USING (type)
WHERE unit <> usual_unit
UNION
SELECT o.id, 'other_patient'
FROM observation AS o JOIN encounter AS e ON e.id = encounter_id AND e.patient_id <> o.patient_id
UNION
SELECT o.id, 'before_encounter'
FROM observation AS o JOIN encounter AS e ON e.id = encounter_id AND recorded_at < encounter_date
