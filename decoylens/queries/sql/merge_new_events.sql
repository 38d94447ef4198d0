WITH incoming AS (
    SELECT
        (eventid, "timestamp", src_ip, session, username, password, input, message,
         dst_port, dst_ip, version, hassh, ja4, ja4h) AS logged,
        sensor,
        min(ship_date) AS ship_date
    FROM raw_events
    GROUP BY ALL
), held AS (
    SELECT
        (eventid, "timestamp", src_ip, session, username, password, input, message,
         dst_port, dst_ip, version, hassh, ja4, ja4h) AS logged,
        sensor,
        ship_date
    FROM ssh_events
), merged AS (
    SELECT sensor, ship_date, false AS is_new FROM held
    UNION ALL
    SELECT sensor, ship_date, true
    FROM incoming
    ANTI JOIN held
        ON held.sensor = incoming.sensor AND held.logged IS NOT DISTINCT FROM incoming.logged
)
SELECT
    sensor,
    ship_date,
    count(*) FILTER (NOT is_new) AS existing,
    count(*) FILTER (is_new) AS inserted,
    count(*) AS total
FROM merged
GROUP BY sensor, ship_date
