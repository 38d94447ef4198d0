SELECT
    server,
    count(*) AS commands,
    count(DISTINCT src_ip) AS ips,
    count(DISTINCT session) AS sessions,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM named_servers
GROUP BY server
