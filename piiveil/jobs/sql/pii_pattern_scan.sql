-- Per column and code, non-NULL values and values containing a match.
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
h AS (SELECT table_name, column_name, CAST(count(value) AS BIGINT) AS n_values,
             CAST(count(*) FILTER (WHERE regexp_matches(value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS BIGINT) AS e,
             CAST(count(*) FILTER (WHERE regexp_matches(value, '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}')) AS BIGINT) AS p
      FROM long GROUP BY table_name, column_name)
SELECT table_name, column_name, 1 AS pii_code, n_values, e AS n_hits FROM h WHERE e > 0
UNION ALL
SELECT table_name, column_name, 2, n_values, p FROM h WHERE p > 0
