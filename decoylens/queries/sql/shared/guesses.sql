-- Login attempts with both a username and a password.
SELECT * FROM login_events WHERE username IS NOT NULL AND password IS NOT NULL
