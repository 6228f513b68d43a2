WITH totals AS (
    SELECT count(DISTINCT id) AS visits, nullif(count(DISTINCT patient_id), 0) AS patients
    FROM encounter
    WHERE patient_id IS NOT NULL
)
SELECT visits // patients AS average_num_encounter,
       (((200 * visits + patients) // (2 * patients)) * 0.01)::DECIMAL(18, 2) AS average_two_decimals
FROM totals
