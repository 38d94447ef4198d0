SELECT
    "timestamp",
    ts,
    CAST(ts AS DATE) AS day,
    date_trunc('hour', ts) AS hour,
    strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS iso
FROM dated_events
