WITH busiest AS (
    SELECT src_ip, count(*) AS events
    FROM raw_events
    WHERE src_ip IS NOT NULL
    GROUP BY src_ip
    ORDER BY events DESC, src_ip
    LIMIT 1
)
SELECT
    count(*) AS total_events,
    count(DISTINCT src_ip) AS unique_ips,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS login_attempts,
    count(*) FILTER (eventid = 'cowrie.command.input') AS commands_run,
    nullif(count(DISTINCT session), 0) AS sessions,
    strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS first_seen,
    strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS last_seen,
    (SELECT src_ip FROM busiest) AS top_ip,
    (SELECT events FROM busiest) AS top_ip_count
FROM raw_events
