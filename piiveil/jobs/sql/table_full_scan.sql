SELECT * FROM login_events
