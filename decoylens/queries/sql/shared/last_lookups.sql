-- Each address's latest lookup.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM geo_lookups
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, lookup_id DESC) = 1
