WITH le AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) rn
                 FROM login_events) WHERE rn = 1),
f AS (
  SELECT 'guest_reviews' AS table_name, review_id AS row_id, 'review_text' AS column_name,
    CAST(len(regexp_extract_all(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS INTEGER) AS n_email,
    CAST(len(regexp_extract_all(review_text, '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}')) AS INTEGER) AS n_phone
  FROM guest_reviews
  UNION ALL
  SELECT 'property_contacts', contact_id, 'notes',
    CAST(len(regexp_extract_all(notes, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS INTEGER),
    CAST(len(regexp_extract_all(notes, '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}')) AS INTEGER)
  FROM property_contacts
  UNION ALL
  SELECT 'login_events', event_id, 'session_info',
    CAST(len(regexp_extract_all(session_info, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS INTEGER),
    CAST(len(regexp_extract_all(session_info, '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}')) AS INTEGER)
  FROM le)
SELECT * FROM f WHERE n_email > 0 OR n_phone > 0
