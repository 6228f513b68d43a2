SELECT change_key, occurrence_key, to_status_key, changed_at
FROM fact_status_change
WHERE from_status_key = 3
