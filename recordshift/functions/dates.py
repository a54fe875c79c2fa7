"""Date and time expressions for schedule rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day on which the target schedule stores times of day.
TIME_ANCHOR = dt.date(1970, 2, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without zone equal to ``value``'s wall-clock time, whatever the session or system zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_part(ts: Column | str) -> Column:
    """Calendar date of a datetime."""
    return _col(ts).cast("date")


def anchor_time(ts: Column | str, anchor: dt.date = TIME_ANCHOR) -> Column:
    """The time of day of ``ts`` (microseconds kept) placed on the anchor day."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.lit(anchor.year),
        F.lit(anchor.month),
        F.lit(anchor.day),
        F.hour(ts),
        F.minute(ts),
        F.extract(F.lit("SECOND"), ts),
    )


def status_by_date(date: Column | str, status: Column | str, as_of: dt.date, kept: int = 3,
                   upcoming: int = 1, past: int = 4) -> Column:
    """Restate a schedule status against ``as_of``.

    A NULL status, the kept status (3) or a NULL date stay as they are; otherwise
    the status becomes ``upcoming`` (1) on or after ``as_of`` and ``past`` (4) before.
    """
    d, s = _col(date), _col(status)
    return (
        F.when(s.isNull() | (s == F.lit(kept)) | d.isNull(), s)
        .when(d >= F.lit(as_of), F.lit(upcoming))
        .otherwise(F.lit(past))
        .cast("int")
    )


def repair_date(date: Column | str, fallback: Column | str) -> Column:
    """A missing (or zero, read as NULL) date takes the fallback date."""
    return F.coalesce(_col(date), _col(fallback))
