SELECT subnet, count(*) AS ips, CAST(sum("count") AS BIGINT) AS events
FROM ipv4_hosts
GROUP BY subnet
HAVING ips >= 3
