SELECT date_trunc('hour', ts) AS hour, count(*) AS "count"
FROM dated_events
WHERE ts IS NOT NULL
GROUP BY 1
