SELECT c.contact_id, c.property_id, c.email, r.request_id
FROM property_contacts c JOIN erasure_requests r
  ON lower(trim(c.email)) = lower(trim(r.subject_email))
WHERE r.status = 'open' AND r.scope IN ('contacts', 'all')
