SELECT input, count(*) AS "count"
FROM command_events
GROUP BY input
ORDER BY 2 DESC, input NULLS LAST
LIMIT 20
