SELECT event_id, property_id, outcome, event_time, ingested_at,
       CASE WHEN login_name IS NULL OR trim(login_name) = '' THEN NULL
            ELSE sha256(lower(trim(login_name))) END AS login_token
FROM login_events
