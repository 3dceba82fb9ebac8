WITH hit AS (
  SELECT DISTINCT l.event_id
  FROM login_events l JOIN erasure_requests r
    ON lower(trim(l.login_name)) = lower(trim(r.subject_email))
  WHERE r.status = 'open' AND r.scope IN ('logins', 'all'))
SELECT l.event_id, l.property_id,
  CASE WHEN h.event_id IS NOT NULL THEN 'REDACTED' ELSE l.login_name END AS login_name,
  l.ip_address, l.user_agent, l.outcome, l.event_time, l.ingested_at,
  CASE WHEN h.event_id IS NOT NULL THEN NULL ELSE l.session_info END AS session_info
FROM login_events l LEFT JOIN hit h ON l.event_id = h.event_id
