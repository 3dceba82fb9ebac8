WITH hit AS (
  SELECT DISTINCT c.contact_id
  FROM property_contacts c JOIN erasure_requests r
    ON lower(trim(c.email)) = lower(trim(r.subject_email))
  WHERE r.status = 'open' AND r.scope IN ('contacts', 'all'))
SELECT c.contact_id, c.property_id, c.contact_role,
  CASE WHEN h.contact_id IS NOT NULL THEN 'REDACTED' ELSE c.full_name END AS full_name,
  CASE WHEN h.contact_id IS NOT NULL THEN NULL ELSE c.email END AS email,
  CASE WHEN h.contact_id IS NOT NULL THEN NULL ELSE c.phone END AS phone,
  c.is_emergency, c.notes, c.updated_at
FROM property_contacts c LEFT JOIN hit h ON c.contact_id = h.contact_id
