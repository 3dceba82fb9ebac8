SELECT table_name FROM (VALUES ('properties'), ('property_contacts'), ('guest_reviews'),
  ('payout_accounts'), ('login_events'), ('erasure_requests')) t(table_name)
