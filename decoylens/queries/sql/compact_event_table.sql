SELECT
    CAST(ts AS DATE) AS event_date,
    CAST(sum(copies) AS BIGINT) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (dates > 1) AS reshipped
FROM (
    SELECT * EXCLUDE (ship_date), count(*) AS copies, count(DISTINCT ship_date) AS dates
    FROM dated_events
    GROUP BY ALL
)
GROUP BY 1
