WITH traced AS (
    SELECT
        sensor,
        shipped_at,
        trim(line, ' ' || chr(9)) <> '' AS is_filled,
        min(shipped_at) OVER (PARTITION BY sensor, line) AS source
    FROM parsed_lines
)
SELECT
    sensor,
    shipped_at,
    count(*) FILTER (is_filled) AS lines,
    count(*) FILTER (is_filled AND source < shipped_at) AS repeated,
    min(source) FILTER (is_filled AND source < shipped_at) AS earliest_source
FROM traced
GROUP BY sensor, shipped_at
