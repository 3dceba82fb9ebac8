WITH k AS (
  SELECT 'properties' AS t, property_id AS id, count(*) OVER (PARTITION BY property_id) AS n FROM properties
  UNION ALL SELECT 'property_contacts', contact_id, count(*) OVER (PARTITION BY contact_id) FROM property_contacts
  UNION ALL SELECT 'guest_reviews', review_id, count(*) OVER (PARTITION BY review_id) FROM guest_reviews
  UNION ALL SELECT 'payout_accounts', account_id, count(*) OVER (PARTITION BY account_id) FROM payout_accounts
  UNION ALL SELECT 'login_events', event_id, 1 FROM login_events
  UNION ALL SELECT 'erasure_requests', request_id, count(*) OVER (PARTITION BY request_id) FROM erasure_requests)
SELECT t AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND n = 1) AS BIGINT) AS n_loaded,
       CAST(count(*) FILTER (WHERE id IS NULL OR n > 1) AS BIGINT) AS n_quarantined
FROM k GROUP BY t
