SELECT country, CAST(sum("count") AS BIGINT) AS "count"
FROM placed_ips
WHERE country IS NOT NULL
GROUP BY country
ORDER BY 2 DESC, country
LIMIT 12
