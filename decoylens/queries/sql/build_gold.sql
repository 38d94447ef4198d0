(
    SELECT 'ips' AS gold, src_ip AS k1, CAST(NULL AS VARCHAR) AS k2, count(*) AS n
    FROM raw_events
    WHERE src_ip IS NOT NULL
    GROUP BY src_ip
) UNION ALL (
    SELECT 'credentials', username, password, count(*) AS n
    FROM raw_events
    WHERE starts_with(eventid, 'cowrie.login') AND username IS NOT NULL AND password IS NOT NULL
    GROUP BY username, password
    ORDER BY n DESC, username, password
    LIMIT 25
) UNION ALL (
    SELECT 'commands', input, NULL, count(*) AS n
    FROM raw_events
    WHERE eventid = 'cowrie.command.input' AND input IS NOT NULL
    GROUP BY input
    ORDER BY n DESC, input
    LIMIT 25
) UNION ALL (
    SELECT 'hourly', strftime(ts, '%Y-%m-%d %H:00:00+00:00'), NULL, count(*)
    FROM raw_events
    WHERE ts IS NOT NULL
    GROUP BY 2
)
