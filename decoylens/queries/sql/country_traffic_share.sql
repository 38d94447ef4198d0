SELECT
    country,
    CAST(sum("count") AS BIGINT) AS "count",
    sum("count") / (SELECT count(*) FROM ssh_events) AS share
FROM placed_ips
WHERE country IS NOT NULL
GROUP BY country
