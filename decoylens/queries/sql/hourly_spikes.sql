SELECT
    spike_start,
    max(hour) + INTERVAL 1 HOUR AS spike_end,
    CAST(sum(events) AS BIGINT) AS events
FROM episode_hours
GROUP BY spike_start
