-- The narrowest range around each IPv4 address.
SELECT ip, range_id, country, country_code, lat, lon, isp, asn
FROM ipv4_hosts JOIN geo_ranges ON number BETWEEN ip_start AND ip_end
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_end - ip_start, range_id) = 1
