SELECT dst_ip, dst_port, count(*) AS "count", count(DISTINCT src_ip) AS ips
FROM ssh_events
WHERE starts_with(eventid, 'cowrie.direct-tcpip') AND dst_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY dst_ip, dst_port
