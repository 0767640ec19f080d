"""Time expressions: partitions from a timestamp, whole-second spans, month boundaries.

All of them are plain built-ins, so they stay inside whole-stage code generation.  On
``timestamp_ntz`` input they are independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_partitions(df: DataFrame, ts: str, month_col: str = "pickup_month",
                      year_col: str = "pickup_year") -> DataFrame:
    """Append the month, then the year, of ``ts`` as int columns (null when ``ts`` is null)."""
    return df.withColumns({month_col: F.month(ts), year_col: F.year(ts)})


def whole_second_span(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds after dropping each side's fraction (a bigint)."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def month_start(year: int, month: int) -> dt.datetime:
    """First instant of a calendar month."""
    return dt.datetime(year, month, 1)


def next_month_start(year: int, month: int) -> dt.datetime:
    """First instant of the month after ``year``-``month``."""
    return dt.datetime(year + month // 12, month % 12 + 1, 1)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal.  Built from text, so the wall clock is kept exactly
    whatever the time zones of the Python process and of the session are."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """The start of the hour of a timestamp, in the timestamp's own type (zone-free on
    ``timestamp_ntz``, unlike ``date_trunc``, which goes through the session time zone)."""
    return F.window(_col(c), "1 hour").start


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_EPOCH = dt.datetime(1970, 1, 1)


def ntz_as_instant(c: str | Column) -> Column:
    """A ``timestamp_ntz`` read as a UTC instant (``timestamp``), independent of the session
    time zone.  Event-time watermarks need an instant; the wall clock keeps its order."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), _col(c))
    return F.timestamp_micros(micros)


def instant_as_ntz(c: str | Column) -> Column:
    """The inverse of :func:`ntz_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), ntz_literal(_EPOCH))
