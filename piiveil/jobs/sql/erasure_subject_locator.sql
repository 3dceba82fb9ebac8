WITH req AS (
  SELECT request_id, nullif(lower(trim(subject_email)), '') AS s
  FROM erasure_requests WHERE status = 'open')
SELECT r.request_id,
  CAST((SELECT count(*) FROM properties p WHERE lower(trim(p.owner_email)) = r.s) AS BIGINT) AS n_owner,
  CAST((SELECT count(*) FROM property_contacts c WHERE lower(trim(c.email)) = r.s) AS BIGINT) AS n_contacts,
  CAST((SELECT count(*) FROM guest_reviews g WHERE lower(trim(g.guest_email)) = r.s) AS BIGINT) AS n_reviews,
  CAST((SELECT count(DISTINCT l.event_id) FROM login_events l WHERE lower(trim(l.login_name)) = r.s) AS BIGINT) AS n_logins
FROM req r
