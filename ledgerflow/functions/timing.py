"""Epoch-second arithmetic for batch ids and send-time keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, width: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer width."""
    if width <= 0:
        raise ValueError("width must be a positive number of seconds")
    w = F.lit(int(width)).cast("long")
    return ((numerator - F.pmod(numerator, w)) / w).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (independent of the session time zone)."""
    return F.unix_seconds(ts)


def batch_of(ts: Column, width_s: int) -> Column:
    """Tumbling batch id: floor(epoch seconds / width)."""
    return floor_div(epoch_seconds(ts), width_s)


def now_epoch_seconds() -> Column:
    """The query's send time in whole epoch seconds (one reading per query)."""
    return F.unix_seconds(F.current_timestamp())
