SELECT occurrence_id, was.person_id,
       coalesce(was.first_name || ' ' || was.last_name, ' ') AS assignee_name,
       was.department AS department_then, was.role_title AS role_then,
       latest.department AS department_now, latest.person_status AS status_now
FROM fact_task_occurrence
LEFT JOIN dim_person AS was ON was.person_key = assignee_person_key
LEFT JOIN (FROM dim_person QUALIFY effective_date = max(effective_date) OVER (PARTITION BY person_id))
    AS latest ON latest.person_id = was.person_id
