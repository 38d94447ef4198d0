SELECT
    session,
    min(src_ip) AS src_ip,
    min(hassh) AS hassh,
    min(ts) AS started,
    max(ts) AS ended,
    count(*) AS events,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS logins,
    count(*) FILTER (eventid = 'cowrie.command.input') AS commands,
    count(*) FILTER (eventid = 'cowrie.direct-tcpip.request') AS relays,
    count(*) FILTER (eventid = 'cowrie.login.success') > 0 AS logged_in,
    count(*) FILTER (eventid = 'cowrie.session.closed') > 0 AS closed
FROM dated_events
WHERE session IS NOT NULL
GROUP BY session
