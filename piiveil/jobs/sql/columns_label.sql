WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal
  FROM information_schema.columns
  WHERE table_name IN ('properties', 'property_contacts', 'guest_reviews', 'payout_accounts',
                       'login_events', 'erasure_requests')),
v AS (
  SELECT table_name, column_name, answered_at, answer_id,
         CAST(regexp_extract(answer, '[012]') AS INTEGER) AS code
  FROM review_answers WHERE regexp_matches(answer, '^\s*[012]\s*$')),
d AS (
  SELECT table_name, column_name, arg_max(code, (answered_at, answer_id)) AS pii_code
  FROM v GROUP BY table_name, column_name)
SELECT c.table_name, c.column_name, c.ordinal, d.pii_code
FROM cols c LEFT JOIN d USING (table_name, column_name)
