WITH rates AS (
    SELECT
        src_ip AS ip,
        ts,
        count(*) OVER (
            PARTITION BY src_ip ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING
        ) AS rate
    FROM login_events
    WHERE ts IS NOT NULL AND src_ip IS NOT NULL
)
SELECT ip, count(*) AS logins, max(rate) AS peak, first(ts ORDER BY rate DESC, ts) AS peak_at
FROM rates
GROUP BY ip
