SELECT
    country,
    CAST(hour(ts + to_microseconds(CAST(utc_offset * 3600e6 AS BIGINT))) AS INTEGER) AS local_hour,
    count(*) AS events,
    count(DISTINCT ip) AS ips,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM dated_events JOIN placed_ips ON ip = src_ip JOIN country_offsets USING (country)
WHERE ts IS NOT NULL
GROUP BY 1, 2
