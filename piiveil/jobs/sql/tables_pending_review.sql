SELECT t.table_name FROM (VALUES ('properties'), ('property_contacts'), ('guest_reviews'),
  ('payout_accounts'), ('login_events'), ('erasure_requests')) t(table_name)
WHERE t.table_name NOT IN (SELECT name FROM column_inventory WHERE name IS NOT NULL)
