SELECT
    service.country AS service_country,
    range_matches.country AS range_country,
    count(*) AS ips,
    CAST(sum("count") AS BIGINT) AS events,
    coalesce(service.country = range_matches.country, false) AS agree
FROM ip_counts
LEFT JOIN (SELECT * FROM last_lookups WHERE status = 'success') AS service USING (ip)
LEFT JOIN range_matches USING (ip)
GROUP BY 1, 2
