SELECT
    kind,
    fingerprint,
    count(*) AS events,
    count(DISTINCT src_ip) AS ips,
    count(DISTINCT session) AS sessions,
    min(ts) AS first_seen,
    max(ts) AS last_seen
FROM dated_events UNPIVOT (fingerprint FOR kind IN (hassh, ja4, ja4h, version))
GROUP BY kind, fingerprint
