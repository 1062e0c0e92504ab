"""Forecast-error aggregates as Column expressions usable under any ``groupBy``.

Every metric is NULL when any (actual, prediction) pair of the group is missing,
so a single gap is visible instead of silently skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_FLOOR = 1e-9    # denominator floor of MAPE
MAPE_OFFSET = 1e-5   # additive shift of the offset MAPE variant
SMAPE_EPS = 1e-9     # added inside the halved SMAPE denominator


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete(y, p, value: Column) -> Column:
    """``value`` when every pair of the group is present, else NULL."""
    y, p = _col(y), _col(p)
    return F.when(F.count_if(y.isNull() | p.isNull()) == 0, value)


def mae(y, p) -> Column:
    y, p = _col(y), _col(p)
    return complete(y, p, F.avg(F.abs(y - p)))


def mse(y, p) -> Column:
    y, p = _col(y), _col(p)
    return complete(y, p, F.avg((y - p) * (y - p)))


def rmse(y, p) -> Column:
    return F.sqrt(mse(y, p))


def mape(y, p, floor: float = MAPE_FLOOR) -> Column:
    y, p = _col(y), _col(p)
    return complete(y, p, 100.0 * F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(floor))))


def mape_offset(y, p, offset: float = MAPE_OFFSET) -> Column:
    y, p = _col(y), _col(p)
    return complete(y, p, 100.0 * F.avg(F.abs(F.try_divide(y - p, y + F.lit(offset)))))


def smape(y, p, eps: float = SMAPE_EPS) -> Column:
    y, p = _col(y), _col(p)
    denom = (F.abs(y) + F.abs(p) + F.lit(eps)) / 2.0
    return complete(y, p, 100.0 * F.avg(F.abs(p - y) / denom))


def standard_metrics(y, p, with_offset: bool = False) -> list[Column]:
    """``MAE, RMSE, MAPE[, MAPE_offset], SMAPE`` aggregates."""
    out = [mae(y, p).alias("MAE"), rmse(y, p).alias("RMSE"), mape(y, p).alias("MAPE")]
    if with_offset:
        out.append(mape_offset(y, p).alias("MAPE_offset"))
    out.append(smape(y, p).alias("SMAPE"))
    return out
