SELECT country, count(DISTINCT src_ip) AS ips, count(*) AS events
FROM archived_lines
LEFT JOIN last_answers ON ip = src_ip AND status = 'success' AND lat IS NOT NULL AND lon IS NOT NULL
WHERE is_event
GROUP BY country
