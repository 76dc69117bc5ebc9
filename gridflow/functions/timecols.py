"""Time expressions. All of them assume a UTC session (see ``config.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds that a timestamp can hold: years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (double, possibly fractional) to a timestamp, rounded to the
    microsecond. NULL, NaN, infinite and out-of-range inputs give NULL."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    micros = F.round(c.cast("double") * F.lit(1_000_000.0)).cast("long")
    return F.when(
        c.cast("double").between(float(FIRST_SECOND), float(LAST_SECOND)), F.timestamp_micros(micros)
    )


def whole_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Whole epoch seconds (bigint) to a timestamp; out-of-range gives NULL."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.when(
        c.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(c)
    )


def epoch_micros(ts: Column | str) -> Column:
    """Timestamp to microseconds since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def minute_index(ts: Column | str) -> Column:
    """Whole minutes since the epoch: the tumbling-minute number of a timestamp."""
    return F.floor(epoch_micros(ts) / F.lit(60_000_000)).cast("long")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(c) >= 5


