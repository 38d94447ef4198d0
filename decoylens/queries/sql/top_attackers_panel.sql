WITH activity AS (
    SELECT
        CAST(row_number() OVER (ORDER BY count(*) DESC, src_ip) AS INTEGER) AS "position",
        src_ip AS ip,
        count(*) AS events,
        count(*) FILTER (starts_with(eventid, 'cowrie.login')) AS logins,
        count(*) FILTER (eventid = 'cowrie.command.input') AS commands,
        count(DISTINCT session) AS sessions,
        count(DISTINCT sensor) AS sensors
    FROM ssh_events
    WHERE src_ip IS NOT NULL
    GROUP BY src_ip
), favourites AS (
    SELECT src_ip AS ip, username AS top_username
    FROM login_events
    WHERE username IS NOT NULL
    GROUP BY src_ip, username
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY count(*) DESC, username) = 1
)
SELECT activity.*, top_username, country, isp
FROM activity
LEFT JOIN favourites USING (ip)
LEFT JOIN (SELECT * FROM last_lookups WHERE status = 'success') USING (ip)
WHERE "position" <= 20
