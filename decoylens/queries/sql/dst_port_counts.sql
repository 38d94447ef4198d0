SELECT dst_port, count(*) AS "count" FROM ssh_events WHERE dst_port IS NOT NULL GROUP BY dst_port
