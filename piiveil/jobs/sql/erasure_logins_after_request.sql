SELECT r.request_id, l.event_id, l.property_id, l.event_time
FROM login_events l
JOIN erasure_requests r
  ON lower(trim(l.login_name)) = lower(trim(r.subject_email))
WHERE r.status = 'open' AND r.scope IN ('logins', 'all')
  AND l.event_time >= r.received_at
