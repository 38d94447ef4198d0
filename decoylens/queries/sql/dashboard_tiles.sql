SELECT
    tile,
    n,
    format('{:,}', n) AS shown,
    (SELECT strftime(min(ts), '%Y-%m-%d') FROM dated_events) AS caption_date
FROM (
    SELECT 'Total attacks' AS tile, count(*) AS n FROM ssh_events
    UNION ALL SELECT 'Unique IPs', count(DISTINCT src_ip) FROM ssh_events
    UNION ALL SELECT 'Countries', count(DISTINCT country) FROM placed_ips
    UNION ALL SELECT 'Login attempts', count(*) FROM login_events
    UNION ALL SELECT 'Commands run', count(*) FROM command_events
)
