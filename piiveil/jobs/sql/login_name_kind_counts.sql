WITH k AS (
  SELECT event_id,
    CASE WHEN login_name IS NULL OR trim(login_name) = '' THEN 'none'
         WHEN regexp_full_match(trim(login_name), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') THEN 'email'
         WHEN regexp_matches(trim(login_name), '\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{4}') THEN 'phone'
         ELSE 'other' END AS kind
  FROM login_events)
SELECT kind, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events
FROM k GROUP BY kind
