SELECT event_id, property_id, login_name, ip_address, user_agent, outcome,
       event_time, ingested_at, session_info
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
      FROM login_events)
WHERE rn = 1
