SELECT isp, CAST(sum("count") AS BIGINT) AS "count"
FROM placed_ips
WHERE isp IS NOT NULL
GROUP BY isp
ORDER BY 2 DESC, isp
LIMIT 12
