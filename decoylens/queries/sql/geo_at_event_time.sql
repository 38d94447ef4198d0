WITH known AS (
    SELECT ip, make_timestamp(epoch_us(fetched_at)) AS since, country
    FROM geo_lookups
    WHERE status = 'success'
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY ip, fetched_at)
)
SELECT CAST(ts AS DATE) AS day, country, count(*) AS events, count(DISTINCT src_ip) AS ips
FROM (SELECT * FROM dated_events WHERE ts IS NOT NULL)
ASOF LEFT JOIN known ON ip = src_ip AND ts >= since
GROUP BY 1, 2
