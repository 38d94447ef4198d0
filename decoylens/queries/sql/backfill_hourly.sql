SELECT
    date_trunc('hour', ts) AS hour,
    count(*) FILTER (ship_date <= CAST(ts AS DATE)) AS first_count,
    count(*) FILTER (ship_date > CAST(ts AS DATE)) AS late,
    count(*) AS "count"
FROM dated_events
WHERE ts IS NOT NULL
GROUP BY 1
