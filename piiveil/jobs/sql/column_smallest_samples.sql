-- Five smallest distinct values of each guest_reviews column in its own type order.
SELECT column_name, CAST(rk AS INTEGER) AS sample_rank, sample_value FROM (
  SELECT 'review_id' AS column_name, CAST(review_id AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY review_id ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT review_id FROM guest_reviews)
  UNION ALL
  SELECT 'property_id' AS column_name, CAST(property_id AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY property_id ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT property_id FROM guest_reviews)
  UNION ALL
  SELECT 'booking_ref' AS column_name, CAST(booking_ref AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY booking_ref COLLATE "C" ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT booking_ref FROM guest_reviews)
  UNION ALL
  SELECT 'guest_name' AS column_name, CAST(guest_name AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY guest_name COLLATE "C" ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT guest_name FROM guest_reviews)
  UNION ALL
  SELECT 'guest_email' AS column_name, CAST(guest_email AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY guest_email COLLATE "C" ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT guest_email FROM guest_reviews)
  UNION ALL
  SELECT 'rating' AS column_name, CAST(rating AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY rating ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT rating FROM guest_reviews)
  UNION ALL
  SELECT 'language' AS column_name, CAST(language AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY language COLLATE "C" ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT language FROM guest_reviews)
  UNION ALL
  SELECT 'review_text' AS column_name, CAST(review_text AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY review_text COLLATE "C" ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT review_text FROM guest_reviews)
  UNION ALL
  SELECT 'submitted_at' AS column_name, CAST(submitted_at AS VARCHAR) AS sample_value,
         row_number() OVER (ORDER BY submitted_at ASC NULLS FIRST) AS rk
  FROM (SELECT DISTINCT submitted_at FROM guest_reviews)
) WHERE rk <= 5
