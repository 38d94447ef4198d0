SELECT ip, window_start, count(*) AS events
FROM (
    SELECT src_ip AS ip, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start
    FROM (SELECT src_ip, time_bucket(INTERVAL 5 MINUTE, ts) AS slot FROM dated_events)
    WHERE src_ip IS NOT NULL AND slot IS NOT NULL
)
GROUP BY ip, window_start
HAVING events >= 20
