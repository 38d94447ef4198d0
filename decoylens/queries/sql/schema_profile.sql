SELECT
    eventid,
    entry.key AS field,
    count(*) AS n,
    count(*) FILTER (entry.type <> 'NULL') AS filled
FROM raw_events, LATERAL json_each(CASE WHEN is_event THEN line END) AS entry
GROUP BY ALL
