WITH tried AS (
    SELECT CAST(number AS BIGINT) AS number, count(*) AS logins
    FROM login_events JOIN ipv4_hosts ON ip = src_ip
    GROUP BY number
), in_full_blocks AS (
    SELECT *
    FROM (SELECT *, unnest(range(33)) AS bits FROM tried)
    QUALIFY count(*) OVER (PARTITION BY bits, number >> bits) = 1 << bits
), in_largest_block AS (
    SELECT (number >> max(bits)) << max(bits) AS base, max(bits) AS bits, logins
    FROM in_full_blocks
    GROUP BY number, logins
)
SELECT
    format(
        '{}.{}.{}.{}/{}', base >> 24, (base >> 16) % 256, (base >> 8) % 256, base % 256, 32 - bits
    ) AS cidr,
    count(*) AS ips,
    CAST(sum(logins) AS BIGINT) AS logins
FROM in_largest_block
GROUP BY base, bits
