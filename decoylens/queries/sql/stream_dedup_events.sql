SELECT DISTINCT * EXCLUDE (ship_date) FROM ssh_events
