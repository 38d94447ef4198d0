"""UTC timestamp expressions for event times.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decoylens.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_event_time(text: ColumnOrName = "timestamp") -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because Spark's cast also accepts bare dates, times and zone names.
    """
    text = as_column(text)
    text_with_offset = F.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_offset.try_cast("timestamp")


def add_micros(ts: ColumnOrName, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start_ts`` to ``end_ts``."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def micros_into_period(ts: ColumnOrName, period: int) -> Column:
    """Return the microsecond offset within the UTC minute, hour, day or other fixed period."""
    return F.pmod(F.unix_micros(ts), F.lit(period))


def period_start(ts: ColumnOrName, period: int) -> Column:
    """Truncate a timestamp to the start of its fixed, epoch-aligned period."""
    return add_micros(ts, -micros_into_period(ts, period))


def utc_hour(ts: ColumnOrName = "ts") -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(ts, HOUR)


def utc_date(ts: ColumnOrName = "ts") -> Column:
    """Return a timestamp's UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / (DAY // SECOND)).cast("int")
    )


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return _extract_time_part(ts, HOUR, DAY)


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """An instant as ``2025-03-09T07:08:27.344138+00:00``, always with six fraction digits."""
    time_suffix = F.format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        hour_of_day(ts),
        _extract_time_part(ts, MINUTE, HOUR),
        _extract_time_part(ts, SECOND, MINUTE),
        micros_into_period(ts, SECOND),
    )
    return F.concat(format_date(ts), time_suffix)


def format_hour(ts: ColumnOrName) -> Column:
    """Format a timestamp's UTC hour as ``2025-03-09 07:00:00+00:00``."""
    return F.concat(
        format_date(ts), F.format_string(" %02d:00:00+00:00", hour_of_day(ts))
    )


def format_date(ts: ColumnOrName) -> Column:
    """Format a timestamp's UTC date as ``2025-03-09``."""
    return utc_date(ts).cast("string")


def _extract_time_part(ts: ColumnOrName, unit: int, period: int) -> Column:
    return (micros_into_period(ts, period) / unit).cast("int")
