-- Every shipped line with its logged fields and time, which are null unless it is one JSON object.
SELECT
    * EXCLUDE (bare, event),
    CAST(make_timestamp(epoch_us(shipped_at)) AS DATE) AS ship_date,
    event IS NOT NULL AS is_event,
    event ->> 'eventid' AS eventid,
    event ->> 'timestamp' AS "timestamp",
    event ->> 'src_ip' AS src_ip,
    event ->> 'session' AS session,
    event ->> 'username' AS username,
    event ->> 'password' AS password,
    event ->> 'input' AS input,
    event ->> 'message' AS message,
    CASE WHEN json_type(event, '$.dst_port') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(event ->> 'dst_port' AS INTEGER) END AS dst_port,
    event ->> 'dst_ip' AS dst_ip,
    event ->> 'version' AS version,
    event ->> 'hassh' AS hassh,
    event ->> 'ja4' AS ja4,
    event ->> 'ja4h' AS ja4h,
    CASE WHEN regexp_full_match(
        event ->> 'timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        regexp_replace(event ->> 'timestamp', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
    ))) END AS ts
FROM (
    SELECT
        * REPLACE (make_timestamp(epoch_us(shipped_at)) AS shipped_at),
        ltrim(line, chr(65279)) AS bare,
        CASE WHEN json_valid(bare) AND regexp_matches(bare, '^\s*\{') THEN bare END AS event
    FROM log_lines
)
