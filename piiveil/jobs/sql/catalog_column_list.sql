SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                 WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('properties', 'property_contacts', 'guest_reviews', 'payout_accounts',
                     'login_events', 'erasure_requests')
