WITH ids AS (
  SELECT DISTINCT property_id, nullif(lower(trim(email)), '') AS s, 'contact' AS src FROM property_contacts
  UNION
  SELECT DISTINCT property_id, nullif(lower(trim(guest_email)), ''), 'guest' FROM guest_reviews
  UNION
  SELECT DISTINCT property_id, nullif(lower(trim(login_name)), ''), 'login' FROM login_events)
SELECT property_id,
  CAST(count(DISTINCT s) FILTER (WHERE src = 'contact') AS BIGINT) AS n_contact,
  CAST(count(DISTINCT s) FILTER (WHERE src = 'guest') AS BIGINT) AS n_guest,
  CAST(count(DISTINCT s) FILTER (WHERE src = 'login') AS BIGINT) AS n_login,
  CAST(count(DISTINCT s) AS BIGINT) AS n_all
FROM ids GROUP BY property_id
