"""Arithmetic on times without a zone, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def microseconds_between(start: str, end: str) -> Column:
    """Whole microseconds from one SQL expression to another."""
    return F.expr(f"cast(cast(cast(({end}) - ({start}) as interval second) as decimal(20, 6)) * 1000000 as bigint)")


def hour_of(ts: str) -> Column:
    """The hour in which the time column ``ts`` lies."""
    return F.expr(f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)")
