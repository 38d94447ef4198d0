SELECT
    wordlist,
    count(DISTINCT (username, password)) AS entries,
    count(DISTINCT (username, password)) FILTER (eventid IS NOT NULL) AS entries_tried,
    count(eventid) AS tries,
    count(DISTINCT src_ip) AS ips,
    count(eventid) / (SELECT greatest(count(*), 1) FROM guesses) AS share
FROM (SELECT DISTINCT * FROM wordlists) LEFT JOIN guesses USING (username, password)
GROUP BY wordlist
