-- Inventory entries of every fully answered database table.
WITH cols(table_name, column_name, ordinal) AS (VALUES ('properties', 'property_id', 1), ('properties', 'property_name', 2), ('properties', 'country_code', 3), ('properties', 'city', 4), ('properties', 'owner_name', 5), ('properties', 'owner_email', 6), ('properties', 'owner_phone', 7), ('properties', 'is_active', 8), ('properties', 'created_at', 9), ('property_contacts', 'contact_id', 1), ('property_contacts', 'property_id', 2), ('property_contacts', 'contact_role', 3), ('property_contacts', 'full_name', 4), ('property_contacts', 'email', 5), ('property_contacts', 'phone', 6), ('property_contacts', 'is_emergency', 7), ('property_contacts', 'notes', 8), ('property_contacts', 'updated_at', 9), ('guest_reviews', 'review_id', 1), ('guest_reviews', 'property_id', 2), ('guest_reviews', 'booking_ref', 3), ('guest_reviews', 'guest_name', 4), ('guest_reviews', 'guest_email', 5), ('guest_reviews', 'rating', 6), ('guest_reviews', 'language', 7), ('guest_reviews', 'review_text', 8), ('guest_reviews', 'submitted_at', 9), ('payout_accounts', 'account_id', 1), ('payout_accounts', 'property_id', 2), ('payout_accounts', 'holder_name', 3), ('payout_accounts', 'iban', 4), ('payout_accounts', 'bank_name', 5), ('payout_accounts', 'currency', 6), ('payout_accounts', 'valid_from', 7), ('payout_accounts', 'valid_to', 8), ('login_events', 'event_id', 1), ('login_events', 'property_id', 2), ('login_events', 'login_name', 3), ('login_events', 'ip_address', 4), ('login_events', 'user_agent', 5), ('login_events', 'outcome', 6), ('login_events', 'event_time', 7), ('login_events', 'ingested_at', 8), ('login_events', 'session_info', 9), ('erasure_requests', 'request_id', 1), ('erasure_requests', 'property_id', 2), ('erasure_requests', 'subject_email', 3), ('erasure_requests', 'subject_phone', 4), ('erasure_requests', 'scope', 5), ('erasure_requests', 'status', 6), ('erasure_requests', 'received_at', 7), ('erasure_requests', 'note', 8)),
v AS (
  SELECT table_name, column_name, answered_at, answer_id,
         CAST(regexp_extract(answer, '[012]') AS INTEGER) AS code
  FROM review_answers WHERE regexp_matches(answer, '^\s*[012]\s*$')),
d AS (
  SELECT table_name, column_name, arg_max(code, (answered_at, answer_id)) AS pii_code
  FROM v GROUP BY table_name, column_name),
l AS (SELECT c.table_name, c.column_name, c.ordinal, d.pii_code
      FROM cols c LEFT JOIN d USING (table_name, column_name))
SELECT table_name AS name,
       list({'name': column_name,
              'pii': CASE WHEN pii_code = 0 THEN CAST([] AS INTEGER[]) ELSE [pii_code] END}
            ORDER BY ordinal) AS columns
FROM l GROUP BY table_name HAVING count(*) = count(pii_code)
