-- One preview line per column of each pending table.
WITH long AS (
  SELECT 'properties' AS table_name, column_name, value FROM (SELECT CAST(property_id AS VARCHAR) AS property_id, property_name, country_code, city, owner_name, owner_email, owner_phone, CAST(is_active AS VARCHAR) AS is_active, CAST(created_at AS VARCHAR) AS created_at FROM properties)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (property_id, property_name, country_code, city, owner_name, owner_email, owner_phone, is_active, created_at))
  UNION ALL
  SELECT 'property_contacts' AS table_name, column_name, value FROM (SELECT CAST(contact_id AS VARCHAR) AS contact_id, CAST(property_id AS VARCHAR) AS property_id, contact_role, full_name, email, phone, CAST(is_emergency AS VARCHAR) AS is_emergency, notes, CAST(updated_at AS VARCHAR) AS updated_at FROM property_contacts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (contact_id, property_id, contact_role, full_name, email, phone, is_emergency, notes, updated_at))
  UNION ALL
  SELECT 'guest_reviews' AS table_name, column_name, value FROM (SELECT CAST(review_id AS VARCHAR) AS review_id, CAST(property_id AS VARCHAR) AS property_id, booking_ref, guest_name, guest_email, CAST(rating AS VARCHAR) AS rating, language, review_text, CAST(submitted_at AS VARCHAR) AS submitted_at FROM guest_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (review_id, property_id, booking_ref, guest_name, guest_email, rating, language, review_text, submitted_at))
  UNION ALL
  SELECT 'payout_accounts' AS table_name, column_name, value FROM (SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(property_id AS VARCHAR) AS property_id, holder_name, iban, bank_name, currency, CAST(valid_from AS VARCHAR) AS valid_from, CAST(valid_to AS VARCHAR) AS valid_to FROM payout_accounts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (account_id, property_id, holder_name, iban, bank_name, currency, valid_from, valid_to))
  UNION ALL
  SELECT 'login_events' AS table_name, column_name, value FROM (SELECT CAST(event_id AS VARCHAR) AS event_id, CAST(property_id AS VARCHAR) AS property_id, login_name, ip_address, user_agent, outcome, CAST(event_time AS VARCHAR) AS event_time, CAST(ingested_at AS VARCHAR) AS ingested_at, session_info FROM login_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_id, property_id, login_name, ip_address, user_agent, outcome, event_time, ingested_at, session_info))
  UNION ALL
  SELECT 'erasure_requests' AS table_name, column_name, value FROM (SELECT CAST(request_id AS VARCHAR) AS request_id, CAST(property_id AS VARCHAR) AS property_id, subject_email, subject_phone, scope, status, CAST(received_at AS VARCHAR) AS received_at, note FROM erasure_requests)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (request_id, property_id, subject_email, subject_phone, scope, status, received_at, note))),
cols(table_name, column_name, ordinal) AS (VALUES ('properties', 'property_id', 1), ('properties', 'property_name', 2), ('properties', 'country_code', 3), ('properties', 'city', 4), ('properties', 'owner_name', 5), ('properties', 'owner_email', 6), ('properties', 'owner_phone', 7), ('properties', 'is_active', 8), ('properties', 'created_at', 9), ('property_contacts', 'contact_id', 1), ('property_contacts', 'property_id', 2), ('property_contacts', 'contact_role', 3), ('property_contacts', 'full_name', 4), ('property_contacts', 'email', 5), ('property_contacts', 'phone', 6), ('property_contacts', 'is_emergency', 7), ('property_contacts', 'notes', 8), ('property_contacts', 'updated_at', 9), ('guest_reviews', 'review_id', 1), ('guest_reviews', 'property_id', 2), ('guest_reviews', 'booking_ref', 3), ('guest_reviews', 'guest_name', 4), ('guest_reviews', 'guest_email', 5), ('guest_reviews', 'rating', 6), ('guest_reviews', 'language', 7), ('guest_reviews', 'review_text', 8), ('guest_reviews', 'submitted_at', 9), ('payout_accounts', 'account_id', 1), ('payout_accounts', 'property_id', 2), ('payout_accounts', 'holder_name', 3), ('payout_accounts', 'iban', 4), ('payout_accounts', 'bank_name', 5), ('payout_accounts', 'currency', 6), ('payout_accounts', 'valid_from', 7), ('payout_accounts', 'valid_to', 8), ('login_events', 'event_id', 1), ('login_events', 'property_id', 2), ('login_events', 'login_name', 3), ('login_events', 'ip_address', 4), ('login_events', 'user_agent', 5), ('login_events', 'outcome', 6), ('login_events', 'event_time', 7), ('login_events', 'ingested_at', 8), ('login_events', 'session_info', 9), ('erasure_requests', 'request_id', 1), ('erasure_requests', 'property_id', 2), ('erasure_requests', 'subject_email', 3), ('erasure_requests', 'subject_phone', 4), ('erasure_requests', 'scope', 5), ('erasure_requests', 'status', 6), ('erasure_requests', 'received_at', 7), ('erasure_requests', 'note', 8)),
d AS (SELECT DISTINCT table_name, column_name, value FROM long WHERE table_name NOT IN (SELECT name FROM column_inventory WHERE name IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                                   ORDER BY value COLLATE "C" ASC NULLS FIRST) AS rk FROM d),
p AS (SELECT table_name, column_name, string_agg(coalesce(value, ''), ', ' ORDER BY rk) AS preview
      FROM r WHERE rk <= 5 GROUP BY table_name, column_name)
SELECT c.table_name, c.column_name, coalesce(p.preview, '') AS preview
FROM cols c LEFT JOIN p USING (table_name, column_name)
WHERE c.table_name NOT IN (SELECT name FROM column_inventory WHERE name IS NOT NULL)
