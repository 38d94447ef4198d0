SELECT
    ip,
    fetched_at,
    CASE WHEN status = 'success' THEN country END AS country,
    CASE WHEN status = 'success' THEN country_code END AS country_code,
    CASE WHEN status = 'success' THEN lat END AS lat,
    CASE WHEN status = 'success' THEN lon END AS lon,
    CASE WHEN status = 'success' THEN isp END AS isp,
    CASE WHEN status = 'success' THEN asn END AS asn,
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER (PARTITION BY ip) = 1 THEN 'inserted'
        ELSE 'replaced' END AS change
FROM (
    SELECT *, false AS is_new FROM last_lookups
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM last_answers
)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, is_new DESC) = 1
