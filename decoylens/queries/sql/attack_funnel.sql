WITH reached AS (
    SELECT
        min(hassh) AS hassh,
        bool_or(starts_with(eventid, 'cowrie.login')) AS tried,
        bool_or(eventid = 'cowrie.login.success') AS entered,
        bool_or(eventid = 'cowrie.command.input') AS typed,
        bool_or(
            eventid = 'cowrie.command.input'
            AND input IN (SELECT input FROM rule_matches WHERE phase = 'payload')
        ) AS delivered
    FROM ssh_events
    WHERE session IS NOT NULL
    GROUP BY session
)
SELECT
    hassh,
    count(*) AS sessions,
    count(*) FILTER (tried) AS tried_login,
    count(*) FILTER (tried AND entered) AS logged_in,
    count(*) FILTER (tried AND entered AND typed) AS ran_command,
    count(*) FILTER (tried AND entered AND typed AND delivered) AS ran_payload
FROM reached
GROUP BY hassh
