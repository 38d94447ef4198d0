-- The attacking addresses whose latest lookup gave both coordinates.
SELECT ip, "count", country, country_code, lat, lon, isp, asn
FROM ip_counts JOIN last_lookups USING (ip)
WHERE status = 'success' AND lat IS NOT NULL AND lon IS NOT NULL
