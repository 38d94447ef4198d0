SELECT * FROM placed_ips
