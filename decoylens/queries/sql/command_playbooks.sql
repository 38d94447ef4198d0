SELECT min(session) AS example_session, commands, count(*) AS sessions
FROM (
    SELECT session, list(input ORDER BY ts, input) AS commands
    FROM (SELECT DISTINCT session, ts, input FROM command_events)
    WHERE session IS NOT NULL AND ts IS NOT NULL AND input IS NOT NULL
    GROUP BY session
)
GROUP BY commands
HAVING sessions >= 2
