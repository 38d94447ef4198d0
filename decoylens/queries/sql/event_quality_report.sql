SELECT
    sensor,
    count(*) AS events,
    count(*) FILTER (eventid IS NULL) AS no_eventid,
    count(*) FILTER (ts IS NULL) AS bad_time,
    count(*) FILTER (src_ip IS NULL) AS no_ip,
    count(*) FILTER (src_ip IS NOT NULL AND ip IS NULL) AS not_ipv4,
    count(*) FILTER (session IS NULL) AS no_session,
    count(*) FILTER (
        starts_with(eventid, 'cowrie.login') AND (username IS NULL OR password IS NULL)
    ) AS no_credentials,
    count(*) FILTER (eventid = 'cowrie.command.input' AND input IS NULL) AS no_input,
    count(*) FILTER (ship_date > CAST(ts AS DATE)) AS late
FROM dated_events LEFT JOIN ipv4_hosts ON ip = src_ip
GROUP BY sensor
