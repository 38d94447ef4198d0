-- Each command once per distinct download server in it.
SELECT
    src_ip,
    session,
    ts,
    unnest(list_distinct([
        lower(nullif(regexp_extract(pieces[i + 1], '^[A-Za-z0-9.-]+'), ''))
        FOR i IN range(1, len(pieces)) IF regexp_matches(pieces[i], 'https?$')
    ])) AS server
FROM (SELECT *, string_split(input, '://') AS pieces FROM command_events)
