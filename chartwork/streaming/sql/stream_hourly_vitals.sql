SELECT patient_id, type AS observation_type, unit, date_trunc('hour', recorded_at) AS hour_start,
       count(*) AS reading_count, min(reading) AS min_value, max(reading) AS max_value,
       avg(reading) AS mean_value
FROM (SELECT DISTINCT *, TRY_CAST(value AS DOUBLE) AS reading FROM observation)
WHERE patient_id IS NOT NULL AND type IS NOT NULL AND unit IS NOT NULL AND recorded_at IS NOT NULL
  AND regexp_full_match(value, '[0-9]{1,9}(\.[0-9]{1,6})?')
GROUP BY ALL
