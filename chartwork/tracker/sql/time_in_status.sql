WITH spells AS (
    SELECT occurrence_key, to_status_key,
           epoch_us(lead(changed_at) OVER (PARTITION BY occurrence_key ORDER BY changed_at, change_key))
               - epoch_us(changed_at) AS micros
    FROM fact_status_change
)
SELECT task_code, to_status_key AS status_key, count(micros) AS closed_spells,
       count(*) - count(micros) AS open_spells, sum(micros) / 1e6 AS total_seconds,
       max(micros) / 1e6 AS longest_seconds
FROM spells
JOIN fact_task_occurrence USING (occurrence_key)
JOIN dim_task_definition USING (task_definition_key)
GROUP BY task_code, to_status_key
