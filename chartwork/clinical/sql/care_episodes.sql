WITH visits AS (
    SELECT *, lag(encounter_date) OVER (PARTITION BY patient_id ORDER BY encounter_date) AS before
    FROM (SELECT DISTINCT * FROM encounter)
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
      AND coalesce(status, '') <> 'cancelled'
), numbered AS (
    SELECT *,
           count(*) FILTER (before IS NULL OR encounter_date > before + INTERVAL 720 HOUR)
               OVER (PARTITION BY patient_id ORDER BY encounter_date) AS episode_number
    FROM visits
)
SELECT patient_id, episode_number, min(encounter_date) AS started_at, max(encounter_date) AS ended_at,
       count(*) AS encounter_count, count(DISTINCT practitioner_id) AS practitioner_count
FROM numbered
GROUP BY ALL
