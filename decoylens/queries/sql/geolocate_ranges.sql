SELECT * FROM ip_counts LEFT JOIN range_matches USING (ip)
