WITH RECURSIVE ties AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY ip) AS pairs,
        count(*) OVER (PARTITION BY username, password) AS hosts
    FROM (SELECT DISTINCT src_ip AS ip, username, password FROM guesses WHERE src_ip IS NOT NULL)
), seeds AS (
    SELECT DISTINCT src_ip AS ip
    FROM command_events JOIN rule_matches USING (input)
    WHERE phase = 'payload' AND src_ip IN (SELECT ip FROM ties)
), starts AS (
    SELECT DISTINCT ip, if(ip IN (SELECT ip FROM seeds), 1 / (SELECT count(*) FROM seeds), 0) AS own
    FROM ties
), scores AS (
    SELECT 0 AS step, ip, own AS score FROM starts
    UNION ALL
    SELECT step + 1, ip, 0.85 * sum(received / hosts) + 0.15 * own
    FROM (
        SELECT step, username, password, sum(score / pairs) AS received
        FROM scores JOIN ties USING (ip)
        WHERE step < 10
        GROUP BY ALL
    )
    JOIN ties USING (username, password)
    JOIN starts USING (ip)
    GROUP BY step, ip, own
)
SELECT ip, score FROM scores WHERE step = 10
