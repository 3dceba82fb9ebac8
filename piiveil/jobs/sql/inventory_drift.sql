-- New and vanished tables and columns against the saved inventory.
WITH cols(table_name, column_name, ordinal) AS (VALUES ('properties', 'property_id', 1), ('properties', 'property_name', 2), ('properties', 'country_code', 3), ('properties', 'city', 4), ('properties', 'owner_name', 5), ('properties', 'owner_email', 6), ('properties', 'owner_phone', 7), ('properties', 'is_active', 8), ('properties', 'created_at', 9), ('property_contacts', 'contact_id', 1), ('property_contacts', 'property_id', 2), ('property_contacts', 'contact_role', 3), ('property_contacts', 'full_name', 4), ('property_contacts', 'email', 5), ('property_contacts', 'phone', 6), ('property_contacts', 'is_emergency', 7), ('property_contacts', 'notes', 8), ('property_contacts', 'updated_at', 9), ('guest_reviews', 'review_id', 1), ('guest_reviews', 'property_id', 2), ('guest_reviews', 'booking_ref', 3), ('guest_reviews', 'guest_name', 4), ('guest_reviews', 'guest_email', 5), ('guest_reviews', 'rating', 6), ('guest_reviews', 'language', 7), ('guest_reviews', 'review_text', 8), ('guest_reviews', 'submitted_at', 9), ('payout_accounts', 'account_id', 1), ('payout_accounts', 'property_id', 2), ('payout_accounts', 'holder_name', 3), ('payout_accounts', 'iban', 4), ('payout_accounts', 'bank_name', 5), ('payout_accounts', 'currency', 6), ('payout_accounts', 'valid_from', 7), ('payout_accounts', 'valid_to', 8), ('login_events', 'event_id', 1), ('login_events', 'property_id', 2), ('login_events', 'login_name', 3), ('login_events', 'ip_address', 4), ('login_events', 'user_agent', 5), ('login_events', 'outcome', 6), ('login_events', 'event_time', 7), ('login_events', 'ingested_at', 8), ('login_events', 'session_info', 9), ('erasure_requests', 'request_id', 1), ('erasure_requests', 'property_id', 2), ('erasure_requests', 'subject_email', 3), ('erasure_requests', 'subject_phone', 4), ('erasure_requests', 'scope', 5), ('erasure_requests', 'status', 6), ('erasure_requests', 'received_at', 7), ('erasure_requests', 'note', 8)),
names AS (SELECT DISTINCT name FROM column_inventory WHERE name IS NOT NULL),
listed AS (
  SELECT DISTINCT name AS table_name, c.name AS column_name
  FROM (SELECT name, unnest(columns) AS c FROM column_inventory WHERE name IS NOT NULL)
  WHERE c.name IS NOT NULL),
dbt AS (SELECT DISTINCT table_name FROM cols)
SELECT table_name, CAST(NULL AS VARCHAR) AS column_name, 'new_table' AS drift
FROM dbt WHERE table_name NOT IN (SELECT name FROM names)
UNION ALL
SELECT name, NULL, 'dropped_table' FROM names WHERE name NOT IN (SELECT table_name FROM dbt)
UNION ALL
SELECT c.table_name, c.column_name, 'new_column' FROM cols c
WHERE c.table_name IN (SELECT name FROM names)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.table_name = c.table_name
                  AND l.column_name = c.column_name)
UNION ALL
SELECT l.table_name, l.column_name, 'dropped_column' FROM listed l
WHERE l.table_name IN (SELECT table_name FROM dbt)
  AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = l.table_name
                  AND c.column_name = l.column_name)
