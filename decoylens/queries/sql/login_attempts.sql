SELECT * EXCLUDE (ts) FROM login_events
