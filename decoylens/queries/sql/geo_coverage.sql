SELECT
    CASE
        WHEN lookup_id IS NULL THEN 'not_looked_up'
        WHEN status IS DISTINCT FROM 'success' THEN 'failed'
        WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
        ELSE 'placed'
    END AS outcome,
    count(*) AS ips,
    CAST(sum("count") AS BIGINT) AS events
FROM ip_counts LEFT JOIN last_lookups USING (ip)
GROUP BY 1
