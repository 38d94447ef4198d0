WITH entries AS (
    SELECT 'countries' AS panel, country AS k1, CAST(NULL AS VARCHAR) AS k2, sum("count") AS n
    FROM placed_ips
    GROUP BY country
    UNION ALL SELECT 'networks', isp, NULL, sum("count") FROM placed_ips GROUP BY isp
    UNION ALL SELECT 'credentials', username, password, count(*) FROM guesses GROUP BY ALL
    UNION ALL SELECT 'commands', input, NULL, count(*) FROM command_events GROUP BY input
)
SELECT
    panel,
    CAST(row_number() OVER (PARTITION BY panel ORDER BY n DESC, k1, k2) AS INTEGER) AS "position",
    CASE WHEN panel = 'commands' THEN replace(substr(k1, 1, 90), chr(10), ' ') ELSE k1 END AS label,
    CASE WHEN k2 = '' THEN '(empty)' ELSE k2 END AS detail,
    CAST(n AS BIGINT) AS n
FROM entries
WHERE k1 IS NOT NULL
QUALIFY "position" <= CASE WHEN panel IN ('countries', 'networks') THEN 12 ELSE 25 END
