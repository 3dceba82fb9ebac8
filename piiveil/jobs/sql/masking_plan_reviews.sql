WITH hit AS (
  SELECT DISTINCT g.review_id
  FROM guest_reviews g JOIN erasure_requests r
    ON lower(trim(g.guest_email)) = lower(trim(r.subject_email))
  WHERE r.status = 'open' AND r.scope IN ('reviews', 'all')),
step1 AS (
  SELECT g.review_id, g.property_id, g.booking_ref,
    CASE WHEN h.review_id IS NOT NULL THEN 'REDACTED' ELSE g.guest_name END AS guest_name,
    CASE WHEN h.review_id IS NOT NULL THEN NULL ELSE g.guest_email END AS guest_email,
    g.rating, g.language,
    CASE WHEN h.review_id IS NOT NULL THEN NULL ELSE g.review_text END AS review_text,
    g.submitted_at
  FROM guest_reviews g LEFT JOIN hit h ON g.review_id = h.review_id)
SELECT review_id, property_id, booking_ref, guest_name, guest_email, rating, language,
  regexp_replace(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}', '[email]', 'g') AS review_text,
  submitted_at
FROM step1
