SELECT
    country,
    count(*) AS events,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS logins,
    max(ts) AS last_seen
FROM dated_events JOIN placed_ips ON ip = src_ip
WHERE country IS NOT NULL
GROUP BY country
