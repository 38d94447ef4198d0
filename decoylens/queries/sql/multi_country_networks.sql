SELECT
    asn,
    count(DISTINCT country) AS n_countries,
    list(DISTINCT country ORDER BY country) AS countries,
    CAST(sum("count") AS BIGINT) AS events
FROM placed_ips
WHERE country IS NOT NULL AND asn <> ''
GROUP BY asn
HAVING n_countries > 1
