SELECT * EXCLUDE (line, ship_date, is_event), CAST(ts AS DATE) AS event_date FROM raw_events
