SELECT DISTINCT login_name AS value FROM login_events
