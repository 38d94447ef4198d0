SELECT
    username,
    password,
    count(DISTINCT src_ip) AS ips,
    first_seen,
    min(src_ip) FILTER (ts = first_seen) AS first_ip,
    count(DISTINCT src_ip) FILTER (ts < first_seen + INTERVAL 24 HOUR) AS ips_first_day
FROM (
    SELECT *, min(ts) OVER (PARTITION BY username, password) AS first_seen
    FROM guesses
    WHERE ts IS NOT NULL AND src_ip IS NOT NULL
)
GROUP BY username, password, first_seen
HAVING ips >= 3
