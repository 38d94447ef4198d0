SELECT
    username,
    password,
    count(*) AS tries,
    count(*) FILTER (eventid = 'cowrie.login.success') AS successes
FROM guesses
GROUP BY username, password
