-- Login attempts, failed or successful.
SELECT * FROM dated_events WHERE starts_with(eventid, 'cowrie.login')
