-- Events per address.
SELECT src_ip AS ip, count(*) AS "count" FROM ssh_events WHERE src_ip IS NOT NULL GROUP BY src_ip
