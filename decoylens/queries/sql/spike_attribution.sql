SELECT
    spike_start,
    src_ip AS ip,
    count(src_ip) AS "count",
    count(src_ip) / sum(count(*)) OVER (PARTITION BY spike_start) AS share
FROM dated_events JOIN episode_hours ON hour = date_trunc('hour', ts)
GROUP BY spike_start, src_ip
QUALIFY row_number() OVER (PARTITION BY spike_start ORDER BY count(src_ip) DESC, src_ip) = 1
