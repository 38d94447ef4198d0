SELECT
    asked.ip,
    asked.fetched_at,
    found.* EXCLUDE (ip, fetched_at, status),
    found.ip IS NOT NULL AS succeeded
FROM last_answers AS asked
LEFT JOIN last_answers AS found ON found.ip = asked.ip AND found.status = 'success'
