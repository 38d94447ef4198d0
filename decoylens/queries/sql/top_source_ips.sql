SELECT src_ip, count(*) AS "count"
FROM ssh_events
GROUP BY src_ip
ORDER BY 2 DESC, src_ip NULLS LAST
LIMIT 20
