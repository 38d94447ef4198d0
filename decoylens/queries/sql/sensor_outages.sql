SELECT
    sensor,
    ts AS silent_from,
    coalesce(lead(ts) OVER own, max(ts) OVER ()) AS silent_until,
    lead(ts) OVER own IS NULL AS ongoing
FROM (SELECT DISTINCT sensor, ts FROM dated_events WHERE ts IS NOT NULL)
WINDOW own AS (PARTITION BY sensor ORDER BY ts)
QUALIFY silent_until > ts + INTERVAL 6 HOUR
