-- The events of all shipments.
SELECT * FROM parsed_lines WHERE is_event
