-- The dotted-quad addresses with their /24 block and their number.
SELECT
    ip,
    "count",
    regexp_replace(ip, '\.\d+$', '') AS subnet,
    list_reduce(
        TRY_CAST(string_split(ip, '.') AS HUGEINT[])[1:4], lambda high, low: high * 256 + low
    ) AS number
FROM ip_counts
WHERE regexp_full_match(ip, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)')
