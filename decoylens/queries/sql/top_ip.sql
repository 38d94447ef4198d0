SELECT ip AS top_ip, "count" AS top_ip_count FROM ip_counts ORDER BY "count" DESC, ip LIMIT 1
