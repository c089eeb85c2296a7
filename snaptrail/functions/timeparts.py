"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

All times in the log are local wall-clock values.  Differences are taken on the
values directly, never through the session time zone, so a daylight-saving
change cannot shift a gap by an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """``later - earlier`` in microseconds as ``bigint``; NULL if either is NULL."""
    seconds = (_col(later) - _col(earlier)).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 on the same clock, as ``bigint``."""
    return micros_between(_epoch(), ts)


def scheduled_departure(departure: str = "local_departure", fallback: str = "created_at") -> Column:
    """The scheduled departure, or the creation time when it is missing."""
    return F.coalesce(F.col(departure), F.col(fallback))


# Season names by month, northern hemisphere: December to February is winter
# (Invierno), March to May spring (Primavera), June to August summer (Verano),
# September to November autumn (Otoño).
SEASONS = [
    ("Invierno", [12, 1, 2]),
    ("Primavera", [3, 4, 5]),
    ("Verano", [6, 7, 8]),
    ("Otoño", [9, 10, 11]),
]


def season_label(ts: Column | str) -> Column:
    """Season of a timestamp's month; NULL for a NULL time."""
    month = F.month(_col(ts))
    expr = None
    for label, months in SEASONS:
        cond = month.isin(months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def year_month(ts: Column | str) -> Column:
    """``'YYYY-MM'`` of a timestamp; NULL for a NULL time."""
    return F.date_format(_col(ts), "yyyy-MM")
