WITH tries AS (
    SELECT src_ip, CAST(ts AS DATE) AS day
    FROM login_events
    WHERE src_ip IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT
        *,
        EXISTS (
            FROM tries AS earlier
            WHERE earlier.src_ip = today.src_ip AND today.day - earlier.day BETWEEN 1 AND keep_days
        ) AS is_blocked
    FROM (SELECT *, unnest([1, 7, 30]) AS keep_days FROM tries) AS today
)
SELECT
    day,
    keep_days,
    count(*) AS logins,
    count(*) FILTER (is_blocked) AS stopped,
    stopped / logins AS share
FROM marked
GROUP BY day, keep_days
