WITH hit AS (
  SELECT DISTINCT event_id FROM login_events
  WHERE event_time < TIMESTAMP '2026-10-01 00:00:00' AND ip_address IS NOT NULL)
SELECT l.event_id, l.property_id, l.login_name,
  CASE WHEN h.event_id IS NOT NULL THEN NULL ELSE l.ip_address END AS ip_address,
  CASE WHEN h.event_id IS NOT NULL THEN NULL ELSE l.user_agent END AS user_agent,
  l.outcome, l.event_time, l.ingested_at, l.session_info
FROM login_events l LEFT JOIN hit h ON l.event_id = h.event_id
