"""Column expressions of the character snapshot: the grouping key and the run stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_character(col: Column | str) -> Column:
    """Full Unicode upper case without locale (ß -> SS, ı -> I); NULL stays NULL, nothing is trimmed."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def minute_stamp(clock: Column | str, rounding: str = "nearest") -> Column:
    """Snap a timestamp to a whole minute.

    ``nearest`` rounds 30.000000 seconds up (00:04:29.999999 -> 00:04, 00:04:30 -> 00:05);
    ``floor`` truncates.
    """
    c = F.col(clock) if isinstance(clock, str) else clock
    if rounding == "nearest":
        return F.date_trunc("minute", c + F.expr("INTERVAL 30 SECONDS"))
    if rounding == "floor":
        return F.date_trunc("minute", c)
    raise ValueError(f"unknown rounding {rounding!r}")


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """The run clock as a literal, so every use of it within a job sees the same instant."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    elif as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")
