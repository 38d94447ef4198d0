SELECT line, ship_date, sensor FROM archived_lines
