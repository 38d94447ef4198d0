WITH records AS (
    (
        SELECT 'ips' AS gold, count(*) AS n FROM raw_events WHERE src_ip IS NOT NULL GROUP BY src_ip
    ) UNION ALL (
        SELECT 'credentials', count(*) AS n
        FROM raw_events
        WHERE starts_with(eventid, 'cowrie.login') AND username IS NOT NULL AND password IS NOT NULL
        GROUP BY username, password
        ORDER BY n DESC
        LIMIT 25
    ) UNION ALL (
        SELECT 'commands', count(*) AS n
        FROM raw_events
        WHERE eventid = 'cowrie.command.input' AND input IS NOT NULL
        GROUP BY input
        ORDER BY n DESC
        LIMIT 25
    ) UNION ALL (
        SELECT 'hourly', count(*) FROM raw_events WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts)
    ) UNION ALL (
        SELECT 'stats', count(*) FROM raw_events
    ) UNION ALL (
        SELECT 'ips_geo', count(*)
        FROM raw_events JOIN last_answers ON ip = src_ip
        WHERE status = 'success' AND lat IS NOT NULL AND lon IS NOT NULL
        GROUP BY ip
    )
)
SELECT gold, count(n) AS "rows", CAST(coalesce(sum(n), 0) AS BIGINT) AS events
FROM unnest(['ips', 'credentials', 'commands', 'hourly', 'stats', 'ips_geo']) AS outputs(gold)
LEFT JOIN records USING (gold)
GROUP BY gold
