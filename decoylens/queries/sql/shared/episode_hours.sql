-- The hours above three times the median, each with the first hour of its episode.
SELECT hour, events, min(hour) OVER (PARTITION BY episode) AS spike_start
FROM (
    SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS episode
    FROM (
        SELECT date_trunc('hour', ts) AS hour, count(*) AS events
        FROM dated_events
        WHERE ts IS NOT NULL
        GROUP BY 1
        QUALIFY count(*) > 3 * median(count(*)) OVER ()
    )
)
