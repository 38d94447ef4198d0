SELECT username, CAST(sum(n) AS BIGINT) AS tries, count(*) AS passwords, max(n) AS max_repeat
FROM (SELECT username, count(*) AS n FROM guesses GROUP BY username, password)
GROUP BY username
