SELECT
    CAST(ts AS DATE) AS event_date,
    count(*) AS rows_before,
    count(*) FILTER (is_own) AS by_address,
    count(*) FILTER (src_ip IS NULL AND session IS NOT NULL AND in_own_session) AS by_session,
    rows_before - by_address - by_session AS rows_after
FROM (
    SELECT *, bool_or(is_own) OVER (PARTITION BY sensor, session) AS in_own_session
    FROM (
        SELECT *, regexp_matches(ip, '^(10|172\.(1[6-9]|2\d|3[01])|192\.168)\.') AS is_own
        FROM dated_events LEFT JOIN ipv4_hosts ON ip = src_ip
    )
)
GROUP BY event_date
