SELECT event_id, load_number,
       (SELECT coalesce(max(change_key), 0) FROM fact_status_change)
           + row_number() OVER (ORDER BY load_number, event_id) AS new_key
FROM (SELECT DISTINCT event_id, if(logged_at < '2025-12-01', 1, 2) AS load_number FROM status_feed)
