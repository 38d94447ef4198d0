WITH RECURSIVE rare AS (
    SELECT *
    FROM (SELECT DISTINCT src_ip AS ip, username, password FROM guesses WHERE src_ip IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY username, password) <= 10
), links AS (
    SELECT DISTINCT one.ip, other.ip AS neighbour
    FROM rare AS one JOIN rare AS other USING (username, password)
), reached (ip, hops, nearest_dropper) USING KEY (ip) AS (
    SELECT DISTINCT src_ip, 0, src_ip
    FROM command_events JOIN rule_matches USING (input)
    WHERE phase = 'payload' AND src_ip IS NOT NULL
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_dropper)
    FROM reached JOIN links USING (ip)
    WHERE neighbour NOT IN (SELECT ip FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
