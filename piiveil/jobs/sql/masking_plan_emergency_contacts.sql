WITH hit AS (
  SELECT DISTINCT c.contact_id
  FROM property_contacts c JOIN properties p ON c.property_id = p.property_id
  WHERE (c.is_emergency = true OR c.contact_role = 'emergency') AND p.is_active = false)
SELECT c.contact_id, c.property_id, c.contact_role,
  CASE WHEN h.contact_id IS NOT NULL THEN 'REDACTED' ELSE c.full_name END AS full_name,
  c.email,
  CASE WHEN h.contact_id IS NOT NULL THEN NULL ELSE c.phone END AS phone,
  c.is_emergency,
  CASE WHEN h.contact_id IS NOT NULL THEN NULL ELSE c.notes END AS notes,
  c.updated_at
FROM property_contacts c LEFT JOIN hit h ON c.contact_id = h.contact_id
