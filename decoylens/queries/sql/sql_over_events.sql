SELECT username, password, count(*) AS tries
FROM login_events
GROUP BY username, password
ORDER BY tries DESC, username NULLS LAST, password NULLS LAST
LIMIT 25
