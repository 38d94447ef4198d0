SELECT
    shasum,
    count(*) AS uploads,
    count(DISTINCT src_ip) AS ips,
    count(DISTINCT session) AS sessions,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    count(DISTINCT filename) AS filenames,
    min(filename) AS example
FROM (
    SELECT
        *,
        CASE WHEN is_event THEN line ->> 'shasum' END AS shasum,
        CASE WHEN is_event THEN line ->> 'filename' END AS filename
    FROM raw_events
)
WHERE eventid = 'cowrie.session.file_upload' AND shasum IS NOT NULL
GROUP BY shasum
