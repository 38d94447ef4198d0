WITH visits AS (
    SELECT DISTINCT
        src_ip,
        CAST(ts AS DATE) AS day,
        CAST(min(ts) OVER (PARTITION BY src_ip) AS DATE) AS first_day
    FROM dated_events
    WHERE ts IS NOT NULL AND src_ip IS NOT NULL
)
SELECT
    day,
    count(*) AS active,
    count(*) FILTER (day = first_day) AS new_ips,
    count(*) FILTER (day > first_day) AS returning_ips,
    (SELECT count(DISTINCT src_ip) FROM visits AS past WHERE past.day <= visits.day) AS seen_so_far
FROM visits
GROUP BY day
