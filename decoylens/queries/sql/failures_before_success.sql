WITH first_in AS (
    SELECT sensor, src_ip AS ip, ts AS success_at, username, password
    FROM dated_events
    WHERE eventid = 'cowrie.login.success' AND ts IS NOT NULL AND src_ip IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor, src_ip ORDER BY ts, username NULLS LAST, password NULLS LAST
    ) = 1
)
SELECT
    *,
    (
        SELECT count(*)
        FROM dated_events AS failed
        WHERE eventid = 'cowrie.login.failed'
            AND failed.sensor = first_in.sensor AND src_ip = ip AND ts < success_at
    ) AS failures
FROM first_in
