SELECT subnet, hour, CAST(sum(n) AS BIGINT) AS logins, count(*) AS ips, max(n) AS max_per_ip
FROM (
    SELECT subnet, ip, date_trunc('hour', ts) AS hour, count(*) AS n
    FROM login_events JOIN ipv4_hosts ON ip = src_ip
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY subnet, hour
HAVING logins > 20 AND max_per_ip <= 20
