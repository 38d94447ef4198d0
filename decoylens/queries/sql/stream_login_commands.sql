SELECT
    session,
    login.ts AS login_ts,
    login.src_ip,
    login.username,
    login.password,
    typed.ts AS command_ts,
    typed.input
FROM dated_events AS login JOIN command_events AS typed USING (session)
WHERE login.eventid = 'cowrie.login.success'
    AND typed.ts BETWEEN login.ts AND login.ts + INTERVAL 10 MINUTE
