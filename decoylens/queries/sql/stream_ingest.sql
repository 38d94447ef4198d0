SELECT sensor, CAST(ts AS DATE) AS event_date, eventid, count(*) AS events
FROM raw_events
GROUP BY ALL
