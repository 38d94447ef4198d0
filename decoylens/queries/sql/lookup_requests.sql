SELECT
    (place + 99) // 100 AS request,
    count(*) AS ips,
    CAST(sum("count") AS BIGINT) AS events,
    CAST(to_json(list(ip ORDER BY place)) AS VARCHAR) AS body
FROM (
    SELECT *, row_number() OVER (ORDER BY "count" DESC, ip) AS place
    FROM ip_counts
    WHERE ip NOT IN (SELECT ip FROM last_lookups WHERE status = 'success')
)
GROUP BY 1
