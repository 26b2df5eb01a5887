"""UTC timestamp parsing and arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

# Date, 'T' or a space, and time with up to six fractional digits. The optional 'Z' or offset is matched separately.
ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+"
ISO_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_utc_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 string as a UTC ``timestamp_ntz``. Return null if it is malformed or not a valid datetime."""
    offset_hours = f"int(substring({col_name}, -6, 3))"
    offset_minutes = f"int(substring({col_name}, -6, 1) || substring({col_name}, -2))"
    return expr(rf"""
        CASE WHEN {col_name} RLIKE r'{ISO_DATETIME_PATTERN}Z?\z' THEN try_cast(trim(TRAILING 'Z' FROM {col_name}) AS timestamp_ntz)
             WHEN {col_name} RLIKE r'{ISO_DATETIME_PATTERN}{ISO_OFFSET_PATTERN}\z'
             THEN try_cast(substring({col_name}, 1, length({col_name}) - 6) AS timestamp_ntz)
                  - make_dt_interval(0, {offset_hours}, {offset_minutes}) END""")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from ``start`` to ``end``. Unlike ``timestampdiff``, this ignores daylight saving."""
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def epoch_seconds(timestamp: str) -> Column:
    """Return the seconds since the Unix epoch, including the fractional part."""
    return seconds_between("timestamp_ntz'1970-01-01 00:00:00'", timestamp).cast(
        "double"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp, such as a file's modification time, to a UTC ``timestamp_ntz``."""
    return expr("timestamp_ntz'1970-01-01 00:00:00'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(timestamp)
