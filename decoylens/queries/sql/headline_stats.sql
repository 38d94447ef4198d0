WITH busiest AS (SELECT * FROM ip_counts ORDER BY "count" DESC, ip LIMIT 1)
SELECT
    count(*) AS total_events,
    count(DISTINCT src_ip) AS unique_ips,
    count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS login_attempts,
    count(*) FILTER (eventid = 'cowrie.command.input') AS commands_run,
    nullif(count(DISTINCT session), 0) AS sessions,
    strftime(min(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS first_seen,
    strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS last_seen,
    (SELECT ip FROM busiest) AS top_ip,
    (SELECT "count" FROM busiest) AS top_ip_count
FROM dated_events
