SELECT
    count(*) AS lines,
    count(*) FILTER (is_event) AS events,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS logins
FROM parsed_lines
