-- Person clusters: identifiers reachable from each other through shared rows.
WITH RECURSIVE src AS (
  SELECT owner_email AS e, owner_phone AS p FROM properties
  UNION ALL SELECT email, phone FROM property_contacts
  UNION ALL SELECT subject_email, subject_phone FROM erasure_requests),
ids AS (
  SELECT CASE WHEN contains(lower(trim(e)), '@') THEN 'email:' || lower(trim(e)) END AS a,
         CASE WHEN regexp_replace(p, '[^0-9]', '', 'g') <> ''
              THEN 'phone:' || regexp_replace(p, '[^0-9]', '', 'g') END AS b
  FROM src),
nodes AS (SELECT a AS n FROM ids WHERE a IS NOT NULL UNION SELECT b FROM ids WHERE b IS NOT NULL),
edges AS (SELECT a AS x, b AS y FROM ids WHERE a IS NOT NULL AND b IS NOT NULL
          UNION SELECT b, a FROM ids WHERE a IS NOT NULL AND b IS NOT NULL),
reach(start, n) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.start, e.y FROM reach r JOIN edges e ON r.n = e.x)
SELECT split_part(start, ':', 1) AS kind, substr(start, strpos(start, ':') + 1) AS value,
       min(n COLLATE "C") AS cluster
FROM reach GROUP BY start
