SELECT ip, "count", country, country_code, lat, lon, isp, asn
FROM ip_counts LEFT JOIN (SELECT * FROM last_lookups WHERE status = 'success') USING (ip)
