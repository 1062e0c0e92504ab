"""Per-series feature matrices built from one window specification.

Every window feature of a matrix is declared over the same ``(series, date)``
window, so Spark plans one shuffle, one sort and one Window operator for the whole
matrix; features a caller does not select are pruned from the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.functions import calendar as C
from tidecast.functions import windows as Wf
from tidecast.sources.calendar import SNAP_STATES, normalize_calendar
from tidecast.spec import SeriesSpec

RATIO_EPS = 1e-6   # added to the 28-row mean under the lag ratios and the z-score

LAGS = (1, 7, 14, 28)
PRECEDING_MEANS = (7, 14, 28, 56)
PRECEDING_STDS = (7, 14, 28)
INCLUSIVE_MEANS = (28, 56)



def calendar_flags(calendar: DataFrame) -> DataFrame:
    """``d, snap_ca?, snap_tx?, snap_wi?, event_name_1?`` from the calendar."""
    cal = normalize_calendar(calendar)
    keep = ["d"] + [c for c in ("event_name_1", *SNAP_STATES.values()) if c in cal.columns]
    return cal.select(*keep)


def snap_column(columns, state_col: str = "state_id") -> Column:
    """Benefit-day flag of the row's own state; 0 for other states or absent columns."""
    if not all(c in columns for c in SNAP_STATES.values()):
        return F.lit(0)
    state = F.col(state_col)
    expr = None
    for code, col in SNAP_STATES.items():
        flag = F.coalesce(F.col(col).cast("int"), F.lit(0))
        expr = F.when(state == code, flag) if expr is None else expr.when(state == code, flag)
    return expr.otherwise(F.lit(0))


def event_column(columns) -> Column:
    if "event_name_1" not in columns:
        return F.lit(0)
    return F.col("event_name_1").isNotNull().cast("int")


def with_calendar_flags(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Panel plus ``snap`` and ``is_event`` matched on the day label."""
    flags = calendar_flags(calendar)
    joined = panel.join(flags, "d", "left")
    return joined.select(*panel.columns,
                         snap_column(flags.columns).cast("int").alias("snap"),
                         event_column(flags.columns).cast("int").alias("is_event"))


def window_features(df: DataFrame, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """All lag, rolling and cumulative features of the target, per series by date.

    Integer targets use running sums (``RunningSums``: exact, O(rows)); other targets
    use guarded frame aggregates. Both plan as window operators over one sort.
    """
    ids = list(spec.id_cols)
    y = spec.target_col
    w = Wf.series_window(ids, spec.date_col)
    base = [F.col(c) for c in df.columns]
    lags = [Wf.lag(y, n, w).alias(f"lag_{n}") for n in LAGS]
    if isinstance(df.schema[y].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        rs = Wf.RunningSums(y, w)
        staged = df.select(*base, *rs.columns())
        cols = [F.col(c) for c in df.columns] + lags
        cols += [rs.mean(n).alias(f"roll_{n}") for n in PRECEDING_MEANS]
        cols += [rs.std(n).alias(f"roll_std_{n}") for n in PRECEDING_STDS]
        cols += [rs.mean(n, include_current=True).alias(f"roll_in_{n}") for n in INCLUSIVE_MEANS]
        cols.append(F.when(F.col(y).isNotNull(), F.col("_rs_s")).alias("cum_sales"))
        return staged.select(*cols)
    cols = base + lags
    cols += [Wf.rolling_mean(y, n, w).alias(f"roll_{n}") for n in PRECEDING_MEANS]
    cols += [Wf.rolling_std(y, n, w).alias(f"roll_std_{n}") for n in PRECEDING_STDS]
    cols += [Wf.rolling_mean_inclusive(y, n, w).alias(f"roll_in_{n}") for n in INCLUSIVE_MEANS]
    cols.append(Wf.cumulative_sum(y, w).alias("cum_sales"))
    return df.select(*cols)


def derived_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar parts and flags, lag ratios, momenta and the lag z-score."""
    r28 = F.col("roll_28")
    extra = C.calendar_parts(date_col) + C.calendar_flags(date_col)
    for n in (7, 14, 28):
        extra.append(F.try_divide(F.col(f"lag_{n}"), r28 + F.lit(RATIO_EPS))
                     .alias(f"lag{n}_over_roll28"))
    for n in (7, 14, 28):
        extra.append((F.col(f"lag_{n}") - r28).alias(f"mom_{n}_28"))
    z = F.try_divide(F.col("lag_7") - r28,
                     F.coalesce(F.col("roll_std_28"), F.lit(0.0)) + F.lit(RATIO_EPS))
    extra.append(z.alias("z_7_28"))
    return df.select("*", *extra)


def panel_features(panel: DataFrame, calendar: DataFrame | None = None,
                   spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Dated panel rows with every feature; select the ones a matrix needs."""
    rows = panel.where(F.col(spec.date_col).isNotNull())
    # Calendar parts are re-derived from the date, so the stored ones are dropped.
    rows = rows.drop(*[c for c in ("wm_yr_wk", "year", "month") if c in rows.columns])
    if calendar is not None:
        rows = with_calendar_flags(rows, calendar)
    return derived_features(window_features(rows, spec), spec.date_col)


def drop_incomplete(df: DataFrame, columns=None) -> DataFrame:
    """Rows where none of ``columns`` is NULL; ``None`` or empty means every column.

    Apply it after the windows, so kept rows carry the values they had before.
    """
    cols = list(columns) if columns else df.columns
    return df.dropna(how="any", subset=cols)


def burn_in(df: DataFrame, required=("lag_7", "roll_7")) -> DataFrame:
    """Drop the window burn-in: rows missing any of ``required``."""
    return drop_incomplete(df, required)
