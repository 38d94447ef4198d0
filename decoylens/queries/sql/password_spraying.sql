SELECT
    src_ip AS ip,
    password,
    count(DISTINCT username) AS usernames,
    count(*) AS tries,
    count(*) FILTER (eventid = 'cowrie.login.success') AS successes
FROM guesses
WHERE src_ip IS NOT NULL
GROUP BY src_ip, password
HAVING usernames >= 5
