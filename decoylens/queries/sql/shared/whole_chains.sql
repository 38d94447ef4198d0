-- The sessions with reconnaissance, a sandbox check and a payload in that order.
WITH steps AS (
    SELECT session, ts, phase FROM command_events JOIN rule_matches USING (input)
), scouted AS (
    SELECT session, min(ts) AS recon_ts FROM steps WHERE phase = 'recon' GROUP BY session
), checked AS (
    SELECT session, recon_ts, min(ts) AS sandbox_ts
    FROM scouted JOIN steps USING (session)
    WHERE phase = 'sandbox' AND ts >= recon_ts
    GROUP BY ALL
)
SELECT session, recon_ts, sandbox_ts, min(ts) AS payload_ts
FROM checked JOIN steps USING (session)
WHERE phase = 'payload' AND ts >= sandbox_ts
GROUP BY ALL
