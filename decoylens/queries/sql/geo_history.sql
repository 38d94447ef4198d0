WITH used AS (
    SELECT ip, make_timestamp(epoch_us(fetched_at)) AS seen_at, country, asn
    FROM geo_lookups
    WHERE status = 'success'
    QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY ip, fetched_at)
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ip ORDER BY seen_at)
            - row_number() OVER (PARTITION BY ip, country, asn ORDER BY seen_at) AS run
    FROM used
)
SELECT
    ip,
    min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY ip ORDER BY min(seen_at)) AS valid_to,
    country,
    asn,
    count(*) AS lookups
FROM numbered
GROUP BY ip, country, asn, run
