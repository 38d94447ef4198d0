SELECT eventid, ts, src_ip, session, dst_ip, dst_port, ja4, ja4h
FROM dated_events
WHERE dst_port IN (80, 443)
