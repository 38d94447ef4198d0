SELECT CAST(ts AS DATE) AS day, count(*) AS "count" FROM dated_events GROUP BY 1
