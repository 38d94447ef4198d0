-- The lines of each sensor's last shipment of each date.
SELECT *
FROM parsed_lines
QUALIFY shipped_at = max(shipped_at) OVER (PARTITION BY sensor, ship_date)
