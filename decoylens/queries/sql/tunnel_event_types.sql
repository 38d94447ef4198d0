SELECT eventid, count(*) AS "count"
FROM ssh_events
WHERE dst_port IN (80, 443) AND eventid IS NOT NULL
GROUP BY eventid
