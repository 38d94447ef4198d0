SELECT date_trunc('hour', ts) AS hour, count(*) AS "count"
FROM dated_events
WHERE date_trunc('hour', ts) + INTERVAL 49 HOUR <= (SELECT max(ts) FROM dated_events)
GROUP BY 1
