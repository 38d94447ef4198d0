SELECT ip, lat, lon, "count", country, isp FROM placed_ips
