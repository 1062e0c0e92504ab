"""Calendar parts and flags of a date column (Monday is day 0, weeks are ISO 8601)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dow(d) -> Column:
    """Day of week, Monday 0 .. Sunday 6."""
    return F.weekday(_col(d)).cast("int")


def dom(d) -> Column:
    return F.dayofmonth(_col(d)).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def month(d) -> Column:
    return F.month(_col(d)).cast("int")


def quarter(d) -> Column:
    return F.quarter(_col(d)).cast("int")


def is_month_start(d) -> Column:
    return (F.dayofmonth(_col(d)) == 1).cast("int")


def is_month_end(d) -> Column:
    d = _col(d)
    return (d == F.last_day(d)).cast("int")


def is_weekend(d) -> Column:
    return (F.weekday(_col(d)) >= 5).cast("int")


def calendar_parts(d="date") -> list[Column]:
    return [dow(d).alias("dow"), dom(d).alias("dom"), iso_week(d).alias("week"),
            month(d).alias("month"), quarter(d).alias("quarter")]


def calendar_flags(d="date") -> list[Column]:
    return [is_month_start(d).alias("is_month_start"), is_month_end(d).alias("is_month_end"),
            is_weekend(d).alias("is_weekend")]
