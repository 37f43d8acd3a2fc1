"""Time parsing and calendar bucketing as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 instants as the vendors send them: date, 'T', time, an optional
# fraction, then 'Z' or a +hh:mm / -hh:mm offset. Anything else (slash dates,
# missing offsets, empty text) is unparseable.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to a UTC timestamp; NULL when the text is not a valid instant."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def first_instant(*texts: Column) -> Column:
    """The first of several texts that parses as an instant."""
    return F.coalesce(*[parse_instant(t) for t in texts])




def period_bounds(period: str, as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of a relative period around the UTC date of ``as_of``.

    today, yesterday, this_week (weeks start on Monday) and last_month (the
    whole calendar month before the one holding ``as_of``).
    """
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    one = dt.timedelta(days=1)
    if period == "today":
        return day, day + one
    if period == "yesterday":
        return day - one, day
    if period == "this_week":
        start = day - dt.timedelta(days=day.weekday())
        return start, start + dt.timedelta(days=7)
    if period == "last_month":
        this_month = day.replace(day=1)
        prev = (this_month - one).replace(day=1)
        return prev, this_month
    raise ValueError(f"unknown period {period!r}")


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for a naive UTC datetime."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))
