SELECT * FROM ip_counts
