-- Reviews whose personal data is blank if the same booking had one up to two minutes earlier.
WITH judged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM guest_reviews e
    WHERE e.booking_ref = g.booking_ref AND e.submitted_at < g.submitted_at
      AND e.submitted_at >= g.submitted_at - INTERVAL 120 SECONDS) AS follows
  FROM guest_reviews g)
SELECT review_id, property_id, booking_ref,
  CASE WHEN follows THEN 'REDACTED' ELSE guest_name END AS guest_name,
  CASE WHEN follows THEN NULL ELSE guest_email END AS guest_email,
  rating, language,
  CASE WHEN follows THEN NULL ELSE review_text END AS review_text, submitted_at
FROM judged
