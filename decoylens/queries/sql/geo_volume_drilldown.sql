SELECT
    CASE grouping(country, isp) WHEN 0 THEN 'isp' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    country,
    isp,
    count(*) AS events,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS logins,
    count(DISTINCT src_ip) AS ips,
    count(DISTINCT session) AS sessions
FROM ssh_events JOIN placed_ips ON ip = src_ip
GROUP BY ROLLUP (country, isp)
HAVING count(*) > 0
