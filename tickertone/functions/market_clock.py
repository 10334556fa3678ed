"""Trading calendar expressions for UTC timestamps. Holidays and half days are treated as regular days."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.config import MARKET_CLOSE_HOUR, MARKET_OPEN_HOUR, MARKET_TIMEZONE

_FRIDAY = 5


def to_market_time(ts: Column | str) -> Column:
    """Convert a UTC timestamp to the exchange's local time, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(MARKET_TIMEZONE), ts)


def market_date(ts: Column | str) -> Column:
    """Return the date in the exchange's time zone."""
    return to_market_time(ts).cast("date")


def market_hour(ts: Column | str) -> Column:
    """Return the hour of day (0 to 23) in the exchange's time zone."""
    return F.hour(to_market_time(ts))


def market_weekday(ts: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7) in the exchange's time zone."""
    return F.weekday(market_date(ts)) + 1


def is_market_hour(ts: Column | str) -> Column:
    """Return whether the hour is within the regular trading session."""
    return (market_weekday(ts) <= _FRIDAY) & market_hour(ts).between(
        MARKET_OPEN_HOUR, MARKET_CLOSE_HOUR - 1
    )


def next_market_hour(ts: Column) -> Column:
    """Return the first regular trading hour after the hour-aligned timestamp ``ts``, in UTC."""
    next_hour = ts + F.expr("INTERVAL 1 HOUR")
    candidate_date = F.date_add(
        market_date(ts), (market_hour(ts) >= MARKET_OPEN_HOUR).cast("int")
    )
    open_date = F.when(F.weekday(candidate_date) < _FRIDAY, candidate_date).otherwise(
        F.next_day(candidate_date, "Monday")
    )
    next_open_local = open_date.cast("timestamp_ntz") + F.expr(
        f"INTERVAL {MARKET_OPEN_HOUR} HOURS"
    )
    next_open_utc = F.convert_timezone(
        F.lit(MARKET_TIMEZONE), F.lit("UTC"), next_open_local
    )
    return F.when(is_market_hour(next_hour), next_hour).otherwise(next_open_utc)


def cyclic_encodings(hour: Column, weekday: Column) -> dict[str, Column]:
    """Encode hour and weekday as sine/cosine pairs, so 23:00 is adjacent to 00:00 and Sunday to Monday."""
    angles = {
        "signal_hour": hour * math.tau / 24,
        "signal_weekday": weekday * math.tau / 7,
    }
    trig_functions = {"sin": F.sin, "cos": F.cos}
    return {
        f"{name}_{suffix}": fn(angle)
        for name, angle in angles.items()
        for suffix, fn in trig_functions.items()
    }
