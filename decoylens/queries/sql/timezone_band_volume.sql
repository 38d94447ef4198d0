SELECT
    least(abs(utc_offset - 3), 24 - abs(utc_offset - 3)) <= 3 AS in_band,
    count(DISTINCT country) AS countries,
    CAST(sum("count") AS BIGINT) AS events
FROM placed_ips LEFT JOIN country_offsets USING (country)
WHERE country IS NOT NULL
GROUP BY 1
