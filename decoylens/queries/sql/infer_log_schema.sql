WITH kinds AS (
    SELECT
        entry.key AS field,
        CASE
            WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type)
        END AS kind,
        count(*) AS events,
        count(DISTINCT sensor) AS sensors,
        min(shipped_at) AS first_shipped
    FROM raw_events, LATERAL json_each(CASE WHEN is_event THEN line END) AS entry
    GROUP BY ALL
)
SELECT *, count(*) FILTER (kind <> 'null') OVER (PARTITION BY field) > 1 AS mixed FROM kinds
