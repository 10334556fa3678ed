"""Parsing and arithmetic for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that fall in
its daylight-saving gap, so they are avoided here.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INSTANT_PATTERN = rf"^({DATE_PATTERN}T{CLOCK_PATTERN}(?:\.\d{{1,9}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal. A naive datetime is treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.hour(timestamp) * F.expr(
        "INTERVAL 1 HOUR"
    )


def to_epoch_days(timestamp: Column) -> Column:
    """Return the timestamp's date as days since 1970-01-01."""
    return F.unix_date(timestamp.cast("date"))


def to_utc(local_time: Column, offset_minutes: Column) -> Column:
    """Convert a local time that is ``offset_minutes`` ahead of UTC to UTC."""
    return local_time - offset_minutes * F.expr("INTERVAL 1 MINUTE")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours elapsed from ``start`` to ``end`` as a double."""
    return (end - start).cast("long") / 3600.0


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]`` to a UTC timestamp, or null if invalid.

    A missing offset means UTC. Fractional seconds are truncated to microseconds.
    """
    local_time = F.regexp_extract(text, _INSTANT_PATTERN, 1).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    return to_utc(
        local_time,
        F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0),
    )
