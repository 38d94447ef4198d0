SELECT * EXCLUDE (ts) FROM command_events
