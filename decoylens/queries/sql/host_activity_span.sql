SELECT
    src_ip AS ip,
    count(*) AS events,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    count(DISTINCT date_trunc('hour', ts)) AS active_hours
FROM dated_events
WHERE src_ip IS NOT NULL
GROUP BY src_ip
