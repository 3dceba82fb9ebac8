-- Requests after closing the served ones.
-- The tables as the real batch leaves them, plan by plan:
-- contacts, reviews (two rules), emergency_contacts, login_security,
-- payout_accounts (rule 2 matches nothing), auth_logins.
WITH open_req AS (SELECT * FROM erasure_requests WHERE status = 'open'),
s_contacts AS (
  SELECT c.contact_id FROM property_contacts c JOIN open_req r
    ON lower(trim(c.email)) = lower(trim(r.subject_email))
  WHERE r.scope IN ('contacts', 'all')),
c1 AS (
  SELECT c.contact_id, c.property_id, c.contact_role,
    CASE WHEN h THEN 'REDACTED' ELSE c.full_name END AS full_name,
    CASE WHEN h THEN NULL ELSE c.email END AS email,
    CASE WHEN h THEN NULL ELSE c.phone END AS phone,
    c.is_emergency, c.notes, c.updated_at
  FROM (SELECT *, contact_id IN (SELECT contact_id FROM s_contacts) AS h FROM property_contacts) c),
s_reviews1 AS (
  SELECT g.review_id FROM guest_reviews g JOIN open_req r
    ON lower(trim(g.guest_email)) = lower(trim(r.subject_email))
  WHERE r.scope IN ('reviews', 'all')),
g1 AS (
  SELECT g.review_id, g.property_id, g.booking_ref,
    CASE WHEN h THEN 'REDACTED' ELSE g.guest_name END AS guest_name,
    CASE WHEN h THEN NULL ELSE g.guest_email END AS guest_email,
    g.rating, g.language,
    CASE WHEN h THEN NULL ELSE g.review_text END AS review_text, g.submitted_at
  FROM (SELECT *, review_id IN (SELECT review_id FROM s_reviews1) AS h FROM guest_reviews) g),
s_reviews2 AS (SELECT review_id FROM g1 WHERE regexp_matches(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')),
g2 AS (
  SELECT review_id, property_id, booking_ref, guest_name, guest_email, rating, language,
    CASE WHEN h THEN regexp_replace(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}', '[email]', 'g') ELSE review_text END
      AS review_text, submitted_at
  FROM (SELECT *, review_id IN (SELECT review_id FROM s_reviews2) AS h FROM g1)),
s_emergency AS (
  SELECT c.contact_id FROM c1 c JOIN properties p ON c.property_id = p.property_id
  WHERE (c.is_emergency = true OR c.contact_role = 'emergency') AND p.is_active = false),
c2 AS (
  SELECT contact_id, property_id, contact_role,
    CASE WHEN h THEN 'REDACTED' ELSE full_name END AS full_name, email,
    CASE WHEN h THEN NULL ELSE phone END AS phone, is_emergency,
    CASE WHEN h THEN NULL ELSE notes END AS notes, updated_at
  FROM (SELECT *, contact_id IN (SELECT contact_id FROM s_emergency) AS h FROM c1)),
s_security AS (
  SELECT event_id FROM login_events
  WHERE event_time < TIMESTAMP '2026-10-01 00:00:00' AND ip_address IS NOT NULL),
l1 AS (
  SELECT event_id, property_id, login_name,
    CASE WHEN h THEN NULL ELSE ip_address END AS ip_address,
    CASE WHEN h THEN NULL ELSE user_agent END AS user_agent,
    outcome, event_time, ingested_at, session_info
  FROM (SELECT *, event_id IN (SELECT event_id FROM s_security) AS h FROM login_events)),
s_payout AS (SELECT account_id FROM payout_accounts WHERE valid_to < TIMESTAMP '2026-07-01 00:00:00'),
p1 AS (
  SELECT account_id, property_id,
    CASE WHEN h THEN 'REDACTED' ELSE holder_name END AS holder_name,
    CASE WHEN h THEN '****' || right(iban, 4) ELSE iban END AS iban,
    bank_name, currency, valid_from, valid_to
  FROM (SELECT *, account_id IN (SELECT account_id FROM s_payout) AS h FROM payout_accounts)),
s_auth AS (
  SELECT l.event_id FROM l1 l JOIN open_req r
    ON lower(trim(l.login_name)) = lower(trim(r.subject_email))
  WHERE r.scope IN ('logins', 'all')),
l2 AS (
  SELECT event_id, property_id,
    CASE WHEN h THEN 'REDACTED' ELSE login_name END AS login_name,
    ip_address, user_agent, outcome, event_time, ingested_at,
    CASE WHEN h THEN NULL ELSE session_info END AS session_info
  FROM (SELECT *, event_id IN (SELECT event_id FROM s_auth) AS h FROM l1)),
held AS (
  SELECT lower(trim(email)) AS s, 'contacts' AS scope FROM c2
  UNION ALL SELECT lower(trim(guest_email)), 'reviews' FROM g2
  UNION ALL SELECT lower(trim(login_name)), 'logins' FROM l2
  UNION ALL SELECT lower(trim(owner_email)), 'owner' FROM properties),
cand AS (
  SELECT request_id, scope, nullif(lower(trim(subject_email)), '') AS s FROM open_req
  WHERE scope IN ('contacts', 'reviews', 'logins', 'all')),
served AS (
  SELECT request_id FROM cand c
  WHERE c.s IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM held h WHERE h.s = c.s
      AND (h.scope = c.scope OR c.scope = 'all')))
SELECT request_id, property_id, subject_email, subject_phone, scope,
  CASE WHEN request_id IN (SELECT request_id FROM served) THEN 'done' ELSE status END AS status,
  received_at, note
FROM erasure_requests
