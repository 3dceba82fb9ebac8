-- Values changed by the real batch, per column of the keyed tables.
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
d AS (
  SELECT 'property_contacts' AS table_name, 'contact_id' AS column_name, CAST(0 AS BIGINT) AS n_changed
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE m.property_id IS DISTINCT FROM o.property_id) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'contact_role' AS column_name, CAST(count(*) FILTER (WHERE m.contact_role IS DISTINCT FROM o.contact_role) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'full_name' AS column_name, CAST(count(*) FILTER (WHERE m.full_name IS DISTINCT FROM o.full_name) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE m.email IS DISTINCT FROM o.email) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'phone' AS column_name, CAST(count(*) FILTER (WHERE m.phone IS DISTINCT FROM o.phone) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'is_emergency' AS column_name, CAST(count(*) FILTER (WHERE m.is_emergency IS DISTINCT FROM o.is_emergency) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'notes' AS column_name, CAST(count(*) FILTER (WHERE m.notes IS DISTINCT FROM o.notes) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'property_contacts' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE m.updated_at IS DISTINCT FROM o.updated_at) AS BIGINT) AS n_changed FROM c2 m JOIN property_contacts o USING (contact_id)
  UNION ALL
  SELECT 'guest_reviews', 'review_id', CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE m.property_id IS DISTINCT FROM o.property_id) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'booking_ref' AS column_name, CAST(count(*) FILTER (WHERE m.booking_ref IS DISTINCT FROM o.booking_ref) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'guest_name' AS column_name, CAST(count(*) FILTER (WHERE m.guest_name IS DISTINCT FROM o.guest_name) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'guest_email' AS column_name, CAST(count(*) FILTER (WHERE m.guest_email IS DISTINCT FROM o.guest_email) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'rating' AS column_name, CAST(count(*) FILTER (WHERE m.rating IS DISTINCT FROM o.rating) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'language' AS column_name, CAST(count(*) FILTER (WHERE m.language IS DISTINCT FROM o.language) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'review_text' AS column_name, CAST(count(*) FILTER (WHERE m.review_text IS DISTINCT FROM o.review_text) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'guest_reviews' AS table_name, 'submitted_at' AS column_name, CAST(count(*) FILTER (WHERE m.submitted_at IS DISTINCT FROM o.submitted_at) AS BIGINT) AS n_changed FROM g2 m JOIN guest_reviews o USING (review_id)
  UNION ALL
  SELECT 'payout_accounts', 'account_id', CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'property_id' AS column_name, CAST(count(*) FILTER (WHERE m.property_id IS DISTINCT FROM o.property_id) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'holder_name' AS column_name, CAST(count(*) FILTER (WHERE m.holder_name IS DISTINCT FROM o.holder_name) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'iban' AS column_name, CAST(count(*) FILTER (WHERE m.iban IS DISTINCT FROM o.iban) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'bank_name' AS column_name, CAST(count(*) FILTER (WHERE m.bank_name IS DISTINCT FROM o.bank_name) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE m.currency IS DISTINCT FROM o.currency) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'valid_from' AS column_name, CAST(count(*) FILTER (WHERE m.valid_from IS DISTINCT FROM o.valid_from) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id)
  UNION ALL
  SELECT 'payout_accounts' AS table_name, 'valid_to' AS column_name, CAST(count(*) FILTER (WHERE m.valid_to IS DISTINCT FROM o.valid_to) AS BIGINT) AS n_changed FROM p1 m JOIN payout_accounts o USING (account_id))
SELECT * FROM d
