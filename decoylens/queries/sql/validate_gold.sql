WITH keyed AS (
    SELECT 'ips' AS gold, src_ip AS k1, '' AS k2 FROM ssh_events
    UNION ALL SELECT 'hourly', strftime(ts, '%Y-%m-%d %H'), '' FROM dated_events
    UNION ALL SELECT 'credentials', username, password FROM login_events
    UNION ALL SELECT 'commands', input, '' FROM command_events
), sized AS (
    SELECT gold, k1 IS NOT NULL AND k2 IS NOT NULL AS has_key, count(*) AS n
    FROM keyed
    GROUP BY gold, k1, k2
), ranked AS (
    SELECT
        *,
        gold IN ('ips', 'hourly')
            OR row_number() OVER (PARTITION BY gold, has_key ORDER BY n DESC) <= 25 AS fits
    FROM sized
)
SELECT
    gold,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS source_events,
    CAST(coalesce(sum(n) FILTER (NOT has_key), 0) AS BIGINT) AS no_key,
    count(*) FILTER (has_key AND fits) AS table_rows,
    CAST(coalesce(sum(n) FILTER (has_key AND fits), 0) AS BIGINT) AS published,
    CAST(coalesce(sum(n) FILTER (has_key AND NOT fits), 0) AS BIGINT) AS cut_off
FROM (VALUES ('ips'), ('hourly'), ('credentials'), ('commands')) AS names (gold)
LEFT JOIN ranked USING (gold)
GROUP BY gold
