SELECT 'dim_person' AS table_name, 'chk_person_status' AS constraint_name, person_key::TEXT AS row_key
FROM dim_person WHERE person_status NOT IN ('active', 'inactive', 'suspended')
UNION ALL
SELECT 'dim_task_definition', 'chk_task_cadence', task_definition_key::TEXT
FROM dim_task_definition WHERE cadence NOT IN ('once', 'daily', 'weekly', 'monthly')
UNION ALL
SELECT 'dim_task_definition', 'chk_max_occ', task_definition_key::TEXT
FROM dim_task_definition WHERE max_occurrences <= 0
UNION ALL
SELECT 'dim_task_definition', 'chk_task_priority', task_definition_key::TEXT
FROM dim_task_definition WHERE priority NOT IN ('low', 'normal', 'high', 'critical')
UNION ALL
SELECT 'fact_task_occurrence', 'chk_occ_index', occurrence_key::TEXT
FROM fact_task_occurrence WHERE occurrence_index < 1
UNION ALL
SELECT 'fact_task_occurrence', 'chk_days_complete', occurrence_key::TEXT
FROM fact_task_occurrence WHERE days_to_complete < 0
UNION ALL
SELECT 'fact_task_occurrence', 'chk_days_assign', occurrence_key::TEXT
FROM fact_task_occurrence WHERE days_from_assignment < 0
UNION ALL
SELECT 'fact_status_change', 'chk_status_differs', change_key::TEXT
FROM fact_status_change WHERE from_status_key = to_status_key
