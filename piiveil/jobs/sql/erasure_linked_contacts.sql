-- Contacts in the same person cluster as an open contacts request's identifiers.
WITH RECURSIVE src AS (
  SELECT owner_email AS e, owner_phone AS p FROM properties
  UNION ALL SELECT email, phone FROM property_contacts
  UNION ALL SELECT subject_email, subject_phone FROM erasure_requests),
ids AS (
  SELECT CASE WHEN contains(lower(trim(e)), '@') THEN 'email:' || lower(trim(e)) END AS a,
         CASE WHEN regexp_replace(p, '[^0-9]', '', 'g') <> ''
              THEN 'phone:' || regexp_replace(p, '[^0-9]', '', 'g') END AS b
  FROM src),
edges AS (SELECT a AS x, b AS y FROM ids WHERE a IS NOT NULL AND b IS NOT NULL
          UNION SELECT b, a FROM ids WHERE a IS NOT NULL AND b IS NOT NULL),
req AS (
  SELECT request_id,
         CASE WHEN contains(lower(trim(subject_email)), '@') THEN 'email:' || lower(trim(subject_email)) END AS a,
         CASE WHEN regexp_replace(subject_phone, '[^0-9]', '', 'g') <> ''
              THEN 'phone:' || regexp_replace(subject_phone, '[^0-9]', '', 'g') END AS b
  FROM erasure_requests WHERE status = 'open' AND scope IN ('contacts', 'all')),
starts AS (SELECT request_id, a AS n FROM req WHERE a IS NOT NULL
           UNION SELECT request_id, b FROM req WHERE b IS NOT NULL),
reach(request_id, n) AS (
  SELECT request_id, n FROM starts
  UNION
  SELECT r.request_id, e.y FROM reach r JOIN edges e ON r.n = e.x),
con AS (
  SELECT contact_id,
         CASE WHEN contains(lower(trim(email)), '@') THEN 'email:' || lower(trim(email)) END AS a,
         CASE WHEN regexp_replace(phone, '[^0-9]', '', 'g') <> ''
              THEN 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') END AS b
  FROM property_contacts)
SELECT DISTINCT r.request_id, c.contact_id
FROM reach r JOIN con c ON r.n = c.a OR r.n = c.b
