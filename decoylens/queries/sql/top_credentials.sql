SELECT username, password, count(*) AS "count"
FROM login_events
GROUP BY username, password
ORDER BY 3 DESC, username NULLS LAST, password NULLS LAST
LIMIT 25
