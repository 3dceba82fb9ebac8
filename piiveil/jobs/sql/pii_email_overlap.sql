WITH ids AS (
  SELECT DISTINCT 'properties.owner_email' AS src, nullif(lower(trim(owner_email)), '') AS s FROM properties
  UNION SELECT DISTINCT 'property_contacts.email', nullif(lower(trim(email)), '') FROM property_contacts
  UNION SELECT DISTINCT 'guest_reviews.guest_email', nullif(lower(trim(guest_email)), '') FROM guest_reviews
  UNION SELECT DISTINCT 'login_events.login_name', nullif(lower(trim(login_name)), '') FROM login_events
  UNION SELECT DISTINCT 'erasure_requests.subject_email', nullif(lower(trim(subject_email)), '') FROM erasure_requests),
srcs AS (SELECT DISTINCT src FROM ids),
pairs AS (SELECT a.src AS source_a, b.src AS source_b FROM srcs a JOIN srcs b ON a.src < b.src)
SELECT p.source_a, p.source_b,
  CAST((SELECT count(*) FROM ids x JOIN ids y ON x.s = y.s
        WHERE x.src = p.source_a AND y.src = p.source_b AND x.s IS NOT NULL) AS BIGINT) AS n_shared
FROM pairs p
