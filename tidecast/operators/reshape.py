"""Wide-to-long reshaping and the calendar join that build the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.sqltext import quote_name as _quote, quote_text as _text

from tidecast.sources.calendar import normalize_calendar
from tidecast.sources.wide_sales import DAY_PREFIX, day_columns, distinct_series_rows, key_columns


PANEL_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "d",
                 "date", "wm_yr_wk", "year", "month", "sales")


def unpivot_days(wide: DataFrame, prefix: str = DAY_PREFIX) -> DataFrame:
    """One row per input row and day column: keys, ``d`` (the column name), ``sales``.

    Missing cells stay as NULL rows. The day values are exploded from one array with
    their positions, and the position picks the column name from a constant array;
    this keeps the projection one expression wide instead of one per day column.
    The expression is handed to Spark as SQL text in one call, because building a
    thousand Column objects one by one costs seconds of client round trips.
    """
    days = day_columns(wide.columns, prefix)
    if not days:
        raise ValueError("wide sales table has no day columns")
    keys = [_quote(k) for k in key_columns(wide)]
    values = ", ".join(f"CAST({_quote(c)} AS BIGINT)" for c in days)
    names = ", ".join(_text(c) for c in days)
    exploded = wide.selectExpr(*keys, f"posexplode(array({values})) AS (pos, sales)")
    return exploded.selectExpr(*keys, f"element_at(array({names}), pos + 1) AS d", "sales")


def join_calendar(long: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join on the day label adding ``date, wm_yr_wk, year, month`` (and flags).

    Rows without a calendar match keep NULLs. The calendar is broadcast within a
    checked row bound.
    """
    cal = normalize_calendar(calendar)
    return long.join(cal, "d", "left")


def curate_panel(wide: DataFrame, calendar: DataFrame, prefix: str = DAY_PREFIX) -> DataFrame:
    """The long daily panel: one row per (id, d), repeated wide rows counted once.

    Rows whose day label has no calendar row are kept with NULL dates; writers drop them.
    """
    long = unpivot_days(distinct_series_rows(wide), prefix)
    cal = normalize_calendar(calendar).select("d", "date", "wm_yr_wk", "year", "month")
    joined = long.join(cal, "d", "left")
    return joined.select(*PANEL_COLUMNS)


def dated(panel: DataFrame) -> DataFrame:
    """Panel rows that have a calendar date."""
    return panel.where(F.col("date").isNotNull())
