SELECT
    regexp_replace(input, '[0-9]+', '0', 'g') AS shape,
    count(DISTINCT src_ip) AS ips,
    count(*) AS commands,
    count(DISTINCT input) AS variants,
    min(input) AS example,
    min(ts) AS first_seen
FROM command_events
WHERE input IS NOT NULL AND src_ip IS NOT NULL
GROUP BY 1
HAVING ips <= 3
