SELECT * EXCLUDE (sensor, shipped_at, line_no, line, ship_date, is_event, ts) FROM raw_events
