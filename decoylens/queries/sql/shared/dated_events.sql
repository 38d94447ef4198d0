-- The loaded events with their UTC time, which is null where it is invalid.
SELECT
    *,
    CASE WHEN regexp_full_match(
        "timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
    ) THEN make_timestamp(epoch_us(TRY_CAST(
        regexp_replace("timestamp", '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
    ))) END AS ts
FROM ssh_events
