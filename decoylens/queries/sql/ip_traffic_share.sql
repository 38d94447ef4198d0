SELECT
    ip,
    "count",
    "count" / (SELECT count(*) FROM ssh_events) AS share,
    sum("count") OVER (ORDER BY "count" DESC, ip) / (SELECT count(*) FROM ssh_events) AS cum_share
FROM ip_counts
ORDER BY "count" DESC, ip
LIMIT 20
