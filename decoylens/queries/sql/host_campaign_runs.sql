WITH paused AS (
    SELECT
        src_ip,
        ts,
        ts > lag(ts) OVER (PARTITION BY src_ip ORDER BY ts) + INTERVAL 60 MINUTE AS after_pause
    FROM (SELECT DISTINCT src_ip, ts FROM dated_events WHERE ts IS NOT NULL)
), numbered AS (
    SELECT
        src_ip,
        ts,
        sum(if(after_pause, 1, 0)) OVER (
            PARTITION BY src_ip ORDER BY ts ROWS UNBOUNDED PRECEDING
        ) AS run
    FROM paused
)
SELECT
    src_ip AS ip,
    min(ts) AS run_start,
    max(ts) AS run_end,
    count(*) AS events,
    count(DISTINCT sensor) AS sensors
FROM dated_events JOIN numbered USING (src_ip, ts)
GROUP BY src_ip, run
