WITH sightings AS (
    SELECT sensor, 'addresses' AS kind, [src_ip] AS what FROM ssh_events WHERE src_ip IS NOT NULL
    UNION SELECT sensor, 'credentials', [username, password] FROM guesses
    UNION SELECT sensor, 'commands', [input] FROM command_events WHERE input IS NOT NULL
)
SELECT sensor, kind, count(*) AS seen, count(*) FILTER (witnesses = 1) AS "exclusive"
FROM sightings
JOIN (SELECT kind, what, count(*) AS witnesses FROM sightings GROUP BY ALL) USING (kind, what)
GROUP BY sensor, kind
