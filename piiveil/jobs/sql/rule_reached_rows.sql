SELECT l.* FROM login_events l
WHERE l.event_id IN (
  SELECT x.event_id FROM login_events x JOIN erasure_requests r
    ON lower(trim(x.login_name)) = lower(trim(r.subject_email))
  WHERE r.status = 'open' AND r.scope IN ('logins', 'all'))
