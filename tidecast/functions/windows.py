"""Per-series window features over ROWS frames.

Lags and rolling statistics count rows, not days: a missing date does not shift
them. A rolling statistic is NULL unless every row of its frame exists and is
non-null, which Spark's partial frames would otherwise hide.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(id_cols, date_col: str = "date") -> WindowSpec:
    """Rows of one series ordered by date; ``id_cols=()`` is one global series."""
    w = Window.partitionBy(*id_cols) if id_cols else Window.partitionBy()
    return w.orderBy(F.col(date_col).asc_nulls_last())


def lag(y: str, n: int, w: WindowSpec) -> Column:
    """The target ``n`` rows back, as a double."""
    return F.lag(F.col(y), n).over(w).cast("double")


def _full(agg, y: str, w: WindowSpec, start: int, end: int) -> Column:
    frame = w.rowsBetween(start, end)
    need = end - start + 1
    return F.when(F.count(F.col(y)).over(frame) == need, agg(F.col(y)).over(frame))


def rolling_mean(y: str, width: int, w: WindowSpec) -> Column:
    """Mean of the ``width`` rows before this one (this row excluded)."""
    return _full(F.avg, y, w, -width, -1)


def rolling_std(y: str, width: int, w: WindowSpec) -> Column:
    """Sample standard deviation of the ``width`` rows before this one."""
    return _full(F.stddev_samp, y, w, -width, -1)


def rolling_mean_inclusive(y: str, width: int, w: WindowSpec) -> Column:
    """Mean of the ``width`` rows ending at this one (includes the current value)."""
    return _full(F.avg, y, w, -(width - 1), 0)


def cumulative_sum(y: str, w: WindowSpec) -> Column:
    """Running total up to and including this row; NULL where this row's value is."""
    running = F.sum(F.col(y)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(F.col(y).isNotNull(), running)


def diff(y: str, n: int, w: WindowSpec) -> Column:
    """Change against ``n`` rows earlier."""
    return F.col(y) - F.lag(F.col(y), n).over(w)


class RunningSums:
    """Rolling statistics of an integer target from running sums, in O(rows).

    A sliding frame makes Spark re-aggregate ``W`` rows for every row. For integer
    values the running count, sum and sum of squares are exact, so the statistics of
    any frame follow from two lagged running values per column: the mean is the
    exact integer sum over ``W``, and the variance ``(W * Q - S * S) / (W * (W - 1))``
    is formed exactly in integers before one division.

    Use ``columns()`` in one ``select`` and the rolling expressions in a second one.
    """

    def __init__(self, y: str, w: WindowSpec):
        self.y, self.w = y, w
        self.running = w.rowsBetween(Window.unboundedPreceding, 0)

    def columns(self) -> list[Column]:
        y = F.col(self.y).cast("bigint")
        return [
            F.row_number().over(self.w).alias("_rs_n"),
            F.count(y).over(self.running).alias("_rs_c"),
            F.coalesce(F.sum(y).over(self.running), F.lit(0)).alias("_rs_s"),
            F.coalesce(F.sum(y * y).over(self.running), F.lit(0)).alias("_rs_q"),
        ]

    def _diff(self, name: str, upper_lag: int, lower_lag: int) -> Column:
        """Running value ``upper_lag`` rows back minus the one ``lower_lag`` rows back."""
        col = F.col(name)
        hi = col if upper_lag == 0 else F.lag(col, upper_lag, 0).over(self.w)
        return hi - F.lag(col, lower_lag, 0).over(self.w)

    def _frame(self, width: int, include_current: bool):
        up = 0 if include_current else 1
        lo = up + width
        full = (F.col("_rs_n") >= lo) & (self._diff("_rs_c", up, lo) == width)
        return full, self._diff("_rs_s", up, lo), self._diff("_rs_q", up, lo)

    def mean(self, width: int, include_current: bool = False) -> Column:
        full, s, _ = self._frame(width, include_current)
        return F.when(full, s.cast("double") / width)

    def std(self, width: int, include_current: bool = False) -> Column:
        full, s, q = self._frame(width, include_current)
        num = F.lit(width) * q - s * s
        return F.when(full, F.sqrt(num.cast("double") / (width * (width - 1))))

    @staticmethod
    def helper_columns() -> list[str]:
        return ["_rs_n", "_rs_c", "_rs_s", "_rs_q"]
