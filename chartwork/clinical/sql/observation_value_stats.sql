WITH readings AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(value, '[0-9]{1,9}(\.[0-9]{1,6})?')
                THEN TRY_CAST(value AS DOUBLE) END AS reading
    FROM observation
    WHERE type IS NOT NULL AND recorded_at IS NOT NULL
)
SELECT type AS observation_type, unit, strftime(recorded_at, '%Y-%m') AS month,
       count(reading) AS numeric_count, count(*) - count(reading) AS other_count,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
       median(reading) AS median_value
FROM readings
GROUP BY ALL
