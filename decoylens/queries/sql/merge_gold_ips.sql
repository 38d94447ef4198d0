SELECT
    src_ip AS ip,
    count(*) AS "count",
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (
    SELECT src_ip, ts, false AS is_new FROM dated_events
    UNION ALL
    SELECT src_ip, ts, true FROM archived_lines
)
WHERE src_ip IS NOT NULL
GROUP BY src_ip
