SELECT review_id, property_id, booking_ref, guest_name, guest_email, rating, language,
  regexp_replace(
    regexp_replace(review_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}', '[email]', 'g'),
    '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}', '[phone]', 'g') AS review_text,
  submitted_at
FROM guest_reviews
