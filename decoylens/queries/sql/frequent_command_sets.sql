WITH RECURSIVE holders AS (
    SELECT input, list(DISTINCT session) AS ids
    FROM command_events
    WHERE input IS NOT NULL AND session IS NOT NULL
    GROUP BY input
), common AS (
    SELECT *, (SELECT count(DISTINCT id) FROM (SELECT unnest(ids) AS id FROM holders)) AS everyone
    FROM holders
    WHERE 20 * len(ids) >= everyone
), grown AS (
    SELECT [input] AS commands, ids FROM common
    UNION ALL
    SELECT list_append(commands, input), list_intersect(grown.ids, common.ids) AS together
    FROM grown JOIN common ON input > commands[-1]
    WHERE 20 * len(together) >= everyone
)
SELECT commands, len(ids) AS sessions FROM grown WHERE len(commands) > 1
