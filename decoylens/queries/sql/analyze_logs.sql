WITH seen AS (SELECT * FROM parsed_lines WHERE trim(line, ' ' || chr(9)) <> '')
(
    SELECT 'top_source_ips' AS report, src_ip AS k1, CAST(NULL AS VARCHAR) AS k2, count(*) AS n
    FROM seen
    GROUP BY src_ip
    ORDER BY n DESC, k1 NULLS LAST
    LIMIT 20
) UNION ALL (
    SELECT 'top_credentials', username, password, count(*) AS n
    FROM seen
    WHERE starts_with(eventid, 'cowrie.login')
    GROUP BY username, password
    ORDER BY n DESC, username NULLS LAST, password NULLS LAST
    LIMIT 25
) UNION ALL (
    SELECT 'attacks_per_day', strftime(ts, '%Y-%m-%d'), NULL, count(*) FROM seen GROUP BY 2
)
