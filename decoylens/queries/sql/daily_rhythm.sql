WITH cells AS (
    SELECT hour(ts) AS hour_of_day, CAST(ts AS DATE) AS day, src_ip, count(*) AS n
    FROM dated_events
    WHERE ts IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT
        *,
        src_ip IS NOT NULL AND row_number() OVER (
            PARTITION BY day, hour_of_day ORDER BY src_ip IS NULL, n DESC
        ) = 1 AS is_top
    FROM cells
)
SELECT
    CAST(hour_of_day AS INTEGER) AS hour_of_day,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS events,
    count(DISTINCT src_ip) AS ips,
    CAST(coalesce(sum(n) FILTER (NOT is_top), 0) AS BIGINT) AS events_without_top
FROM range(24) AS clock (hour_of_day) LEFT JOIN marked USING (hour_of_day)
GROUP BY 1
