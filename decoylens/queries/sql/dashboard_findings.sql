WITH largest AS (
    SELECT spike_start, max(hour) + INTERVAL 1 HOUR AS spike_end, sum(events) AS total
    FROM episode_hours
    GROUP BY spike_start
    ORDER BY total DESC, spike_start
    LIMIT 1
)
SELECT finding, subject, n, share, labels, spike_start, spike_end
FROM (
    (
        SELECT
            'dropper' AS finding,
            input AS subject,
            count(DISTINCT session) AS n,
            list(DISTINCT technique ORDER BY technique) AS labels
        FROM command_events JOIN whole_chains USING (session) JOIN rule_matches USING (input)
        WHERE ts IS NOT NULL
        GROUP BY input
        HAVING bool_or(phase = 'payload')
        ORDER BY n DESC, input
        LIMIT 1
    ) UNION ALL BY NAME (
        SELECT
            'spike' AS finding,
            src_ip AS subject,
            count(*) AS n,
            count(*) / total AS share,
            spike_start,
            spike_end
        FROM dated_events JOIN largest ON ts >= spike_start AND ts < spike_end
        WHERE src_ip IS NOT NULL
        GROUP BY src_ip, total, spike_start, spike_end
        ORDER BY n DESC, src_ip
        LIMIT 1
    ) UNION ALL BY NAME (
        SELECT
            'network' AS finding,
            asn AS subject,
            CAST(sum("count") AS BIGINT) AS n,
            list(DISTINCT country ORDER BY country) AS labels
        FROM placed_ips
        WHERE country IS NOT NULL AND asn <> ''
        GROUP BY asn
        HAVING len(labels) > 1
        ORDER BY n DESC, asn
        LIMIT 1
    )
)
