SELECT account_id, property_id,
  CASE WHEN valid_to < TIMESTAMP '2026-07-01 00:00:00' THEN 'REDACTED' ELSE holder_name END AS holder_name,
  CASE WHEN valid_to < TIMESTAMP '2026-07-01 00:00:00' THEN '****' || right(iban, 4) ELSE iban END AS iban,
  bank_name, currency, valid_from, valid_to
FROM payout_accounts
