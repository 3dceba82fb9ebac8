-- Open requests, the days they have waited and whether the covered columns still hold the subject.
WITH held(scope, subject) AS (
  SELECT 'contacts', lower(trim(email)) FROM property_contacts
  UNION SELECT 'reviews', lower(trim(guest_email)) FROM guest_reviews
  UNION SELECT 'logins', lower(trim(login_name)) FROM login_events
  UNION SELECT 'owners', lower(trim(owner_email)) FROM properties)
SELECT request_id, CAST(date_diff('day', CAST(received_at AS DATE), DATE '2027-01-01') AS INTEGER) AS days_open,
  CASE WHEN coalesce(trim(subject_email), '') = '' OR scope NOT IN ('contacts', 'reviews', 'logins', 'all') THEN NULL
       ELSE NOT EXISTS (SELECT 1 FROM held h WHERE h.subject = lower(trim(r.subject_email))
                        AND (r.scope = 'all' OR r.scope = h.scope)) END AS is_masked
FROM erasure_requests r WHERE status = 'open'
