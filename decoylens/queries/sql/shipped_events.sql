SELECT * EXCLUDE (line, ship_date, is_event, ts) FROM raw_events
