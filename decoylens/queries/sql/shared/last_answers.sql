-- Each address's last answer in the saved responses.
SELECT
    answer ->> 'query' AS ip,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    answer ->> 'status' AS status,
    answer ->> 'country' AS country,
    answer ->> 'countryCode' AS country_code,
    CASE WHEN json_type(answer, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(answer ->> 'lat' AS DOUBLE) END AS lat,
    CASE WHEN json_type(answer, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(answer ->> 'lon' AS DOUBLE) END AS lon,
    answer ->> 'isp' AS isp,
    answer ->> 'as' AS asn
FROM (
    SELECT
        request_id,
        fetched_at,
        unnest(answers) AS answer,
        generate_subscripts(answers, 1) AS place
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS answers
        FROM geo_batches
    )
)
WHERE (answer ->> 'query') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1
