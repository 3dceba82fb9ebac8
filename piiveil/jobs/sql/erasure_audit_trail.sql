WITH req AS (
  SELECT request_id, scope, lower(trim(subject_email)) AS s
  FROM erasure_requests WHERE status = 'open')
SELECT DISTINCT r.request_id, 'property_contacts' AS table_name, c.contact_id AS row_id
FROM req r JOIN property_contacts c ON lower(trim(c.email)) = r.s
WHERE r.scope IN ('contacts', 'all')
UNION
SELECT DISTINCT r.request_id, 'guest_reviews', g.review_id
FROM req r JOIN guest_reviews g ON lower(trim(g.guest_email)) = r.s
WHERE r.scope IN ('reviews', 'all')
UNION
SELECT DISTINCT r.request_id, 'login_events', l.event_id
FROM req r JOIN login_events l ON lower(trim(l.login_name)) = r.s
WHERE r.scope IN ('logins', 'all')
