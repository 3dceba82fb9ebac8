-- Rows per token and column in the copy for analysts.
WITH v AS (
  SELECT table_name, column_name, answered_at, answer_id,
         CAST(regexp_extract(answer, '[012]') AS INTEGER) AS code
  FROM review_answers WHERE regexp_matches(answer, '^\s*[012]\s*$')),
labels AS (
  SELECT name AS table_name, c.name AS column_name, unnest(c.pii) AS code
  FROM (SELECT name, unnest(columns) AS c FROM column_inventory WHERE name IS NOT NULL)
  UNION
  SELECT table_name, column_name, arg_max(code, (answered_at, answer_id))
  FROM v WHERE table_name NOT IN (SELECT name FROM column_inventory WHERE name IS NOT NULL)
  GROUP BY table_name, column_name),
cells(table_name, column_name, value) AS (
  SELECT 'properties', unnest(['property_id', 'property_name', 'country_code', 'city', 'owner_name', 'owner_email', 'owner_phone', 'is_active', 'created_at']),
    unnest([CAST(property_id AS VARCHAR), CAST(property_name AS VARCHAR), CAST(country_code AS VARCHAR), CAST(city AS VARCHAR), CAST(owner_name AS VARCHAR), CAST(owner_email AS VARCHAR), CAST(owner_phone AS VARCHAR), CAST(is_active AS VARCHAR), CAST(created_at AS VARCHAR)])
  FROM properties
  UNION ALL
  SELECT 'property_contacts', unnest(['contact_id', 'property_id', 'contact_role', 'full_name', 'email', 'phone', 'is_emergency', 'notes', 'updated_at']),
    unnest([CAST(contact_id AS VARCHAR), CAST(property_id AS VARCHAR), CAST(contact_role AS VARCHAR), CAST(full_name AS VARCHAR), CAST(email AS VARCHAR), CAST(phone AS VARCHAR), CAST(is_emergency AS VARCHAR), CAST(notes AS VARCHAR), CAST(updated_at AS VARCHAR)])
  FROM property_contacts
  UNION ALL
  SELECT 'guest_reviews', unnest(['review_id', 'property_id', 'booking_ref', 'guest_name', 'guest_email', 'rating', 'language', 'review_text', 'submitted_at']),
    unnest([CAST(review_id AS VARCHAR), CAST(property_id AS VARCHAR), CAST(booking_ref AS VARCHAR), CAST(guest_name AS VARCHAR), CAST(guest_email AS VARCHAR), CAST(rating AS VARCHAR), CAST(language AS VARCHAR), CAST(review_text AS VARCHAR), CAST(submitted_at AS VARCHAR)])
  FROM guest_reviews
  UNION ALL
  SELECT 'payout_accounts', unnest(['account_id', 'property_id', 'holder_name', 'iban', 'bank_name', 'currency', 'valid_from', 'valid_to']),
    unnest([CAST(account_id AS VARCHAR), CAST(property_id AS VARCHAR), CAST(holder_name AS VARCHAR), CAST(iban AS VARCHAR), CAST(bank_name AS VARCHAR), CAST(currency AS VARCHAR), CAST(valid_from AS VARCHAR), CAST(valid_to AS VARCHAR)])
  FROM payout_accounts
  UNION ALL
  SELECT 'login_events', unnest(['event_id', 'property_id', 'login_name', 'ip_address', 'user_agent', 'outcome', 'event_time', 'ingested_at', 'session_info']),
    unnest([CAST(event_id AS VARCHAR), CAST(property_id AS VARCHAR), CAST(login_name AS VARCHAR), CAST(ip_address AS VARCHAR), CAST(user_agent AS VARCHAR), CAST(outcome AS VARCHAR), CAST(event_time AS VARCHAR), CAST(ingested_at AS VARCHAR), CAST(session_info AS VARCHAR)])
  FROM login_events
  UNION ALL
  SELECT 'erasure_requests', unnest(['request_id', 'property_id', 'subject_email', 'subject_phone', 'scope', 'status', 'received_at', 'note']),
    unnest([CAST(request_id AS VARCHAR), CAST(property_id AS VARCHAR), CAST(subject_email AS VARCHAR), CAST(subject_phone AS VARCHAR), CAST(scope AS VARCHAR), CAST(status AS VARCHAR), CAST(received_at AS VARCHAR), CAST(note AS VARCHAR)])
  FROM erasure_requests
)
SELECT table_name, column_name, sha256(lower(trim(value))) AS token, count(*) AS n_rows
FROM cells
WHERE trim(value) <> '' AND (table_name, column_name) IN (SELECT (table_name, column_name) FROM labels WHERE code <> 0)
GROUP BY ALL
