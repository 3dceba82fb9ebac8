-- Per rule with staged rows, its counts against the unchanged tables.
WITH open_req AS (SELECT * FROM erasure_requests WHERE status = 'open'),
s1 AS (SELECT c.contact_id AS k FROM property_contacts c JOIN open_req r
         ON lower(trim(c.email)) = lower(trim(r.subject_email)) WHERE r.scope IN ('contacts', 'all')),
s2 AS (SELECT g.review_id AS k FROM guest_reviews g JOIN open_req r
         ON lower(trim(g.guest_email)) = lower(trim(r.subject_email)) WHERE r.scope IN ('reviews', 'all')),
s3 AS (SELECT review_id AS k FROM guest_reviews WHERE regexp_matches(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')),
s4 AS (SELECT c.contact_id AS k FROM property_contacts c JOIN properties p ON c.property_id = p.property_id
         WHERE (c.is_emergency = true OR c.contact_role = 'emergency') AND p.is_active = false),
s5 AS (SELECT event_id AS k FROM login_events
         WHERE event_time < TIMESTAMP '2026-10-01 00:00:00' AND ip_address IS NOT NULL),
s6 AS (SELECT account_id AS k FROM payout_accounts WHERE valid_to < TIMESTAMP '2026-07-01 00:00:00'),
s7 AS (SELECT account_id AS k FROM payout_accounts WHERE currency = 'XXX'),
s8 AS (SELECT l.event_id AS k FROM login_events l JOIN open_req r
         ON lower(trim(l.login_name)) = lower(trim(r.subject_email)) WHERE r.scope IN ('logins', 'all')),
rep AS (
  SELECT 'contacts' AS plan_name, 1 AS rule_index, 'property_contacts' AS table_name,
    (SELECT count(*) FROM s1) AS n_staged, (SELECT count(*) FILTER (WHERE k IS NULL) FROM s1) AS n_null_key,
    (SELECT count(*) FROM property_contacts WHERE contact_id IN (SELECT k FROM s1)) AS n_affected
  UNION ALL SELECT 'reviews', 1, 'guest_reviews', (SELECT count(*) FROM s2),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s2),
    (SELECT count(*) FROM guest_reviews WHERE review_id IN (SELECT k FROM s2))
  UNION ALL SELECT 'reviews', 2, 'guest_reviews', (SELECT count(*) FROM s3),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s3),
    (SELECT count(*) FROM guest_reviews WHERE review_id IN (SELECT k FROM s3))
  UNION ALL SELECT 'emergency_contacts', 1, 'property_contacts', (SELECT count(*) FROM s4),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s4),
    (SELECT count(*) FROM property_contacts WHERE contact_id IN (SELECT k FROM s4))
  UNION ALL SELECT 'login_security', 1, 'login_events', (SELECT count(*) FROM s5),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s5),
    (SELECT count(*) FROM login_events WHERE event_id IN (SELECT k FROM s5))
  UNION ALL SELECT 'payout_accounts', 1, 'payout_accounts', (SELECT count(*) FROM s6),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s6),
    (SELECT count(*) FROM payout_accounts WHERE account_id IN (SELECT k FROM s6))
  UNION ALL SELECT 'payout_accounts', 2, 'payout_accounts', (SELECT count(*) FROM s7),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s7),
    (SELECT count(*) FROM payout_accounts WHERE account_id IN (SELECT k FROM s7))
  UNION ALL SELECT 'auth_logins', 1, 'login_events', (SELECT count(*) FROM s8),
    (SELECT count(*) FILTER (WHERE k IS NULL) FROM s8),
    (SELECT count(*) FROM login_events WHERE event_id IN (SELECT k FROM s8)))
SELECT plan_name, CAST(rule_index AS INTEGER) AS rule_index, table_name,
       CAST(n_staged AS BIGINT) AS n_staged, CAST(n_affected AS BIGINT) AS n_affected,
       CAST(n_null_key AS BIGINT) AS n_null_key
FROM rep WHERE n_staged > 0
