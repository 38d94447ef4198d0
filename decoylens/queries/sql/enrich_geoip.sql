SELECT ip, count(*) AS "count", country, country_code, lat, lon, isp, asn
FROM raw_events JOIN last_answers ON ip = src_ip
WHERE status = 'success' AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
