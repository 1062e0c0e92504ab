"""Time-series splits as row tags: holdout, rolling-origin folds and expanding k-fold.

Splits never move rows to the driver: each row learns its fold and role from its
position in its series, computed with window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.baselines import rank_series
from tidecast.spec import FoldSpec, SeriesSpec


def _folds(ranked: DataFrame, folds: FoldSpec) -> DataFrame:
    k, h = folds.n_splits, folds.horizon
    out = ranked.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    out = out.withColumn("t", F.col("n") - (F.lit(k) - F.col("fold") + 1) * h)
    min_train = folds.min_train_size if folds.enforce_min_train else 1
    return out.where(F.col("t") >= min_train)


def rolling_origin_splits(panel: DataFrame, spec: SeriesSpec = SeriesSpec(),
                          folds: FoldSpec = FoldSpec()) -> DataFrame:
    """One row per (series, date, fold) in the fold's train or test window, with ``role``."""
    ids = list(spec.id_cols)
    tagged = _folds(rank_series(panel, spec), folds)
    rn, t = F.col("rn"), F.col("t")
    tagged = tagged.where(rn <= t + folds.horizon)
    return tagged.select(*ids, "date", F.col("fold").cast("int").alias("fold"),
                         F.when(rn <= t, F.lit("train")).otherwise(F.lit("test")).alias("role"))


def fold_bounds(panel: DataFrame, spec: SeriesSpec = SeriesSpec(),
                folds: FoldSpec = FoldSpec()) -> DataFrame:
    """Per (series, fold): first and last training date, test window, training size."""
    ids = list(spec.id_cols)
    h = folds.horizon
    tagged = _folds(rank_series(panel, spec), folds)
    rn, t, d = F.col("rn"), F.col("t"), F.col("date")
    tagged = tagged.where((rn == 1) | (rn == t) | (rn == t + 1) | (rn == t + h))
    return tagged.groupBy(*ids, "fold").agg(
        F.min(F.when(rn == 1, d)).alias("fold_start"),
        F.max(F.when(rn == t, d)).alias("fold_end"),
        F.max(F.when(rn == t + 1, d)).alias("test_start"),
        F.max(F.when(rn == t + h, d)).alias("test_end"),
        F.max(t).cast("int").alias("n_train"),
    ).withColumn("fold", F.col("fold").cast("int"))


def holdout_split(rows: DataFrame, horizon: int = 28, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Tag the last ``horizon`` rows of each series as test, the rest as train."""
    ids = list(spec.id_cols)
    w = Window.partitionBy(*ids).orderBy(F.col(spec.date_col).desc())
    back = F.row_number().over(w)
    out = rows.withColumn("steps_back", back.cast("int"))
    return out.withColumn("role", F.when(F.col("steps_back") <= horizon, F.lit("test"))
                          .otherwise(F.lit("train")))


def expanding_kfold(rows: DataFrame, k: int = 4, spec: SeriesSpec = SeriesSpec(id_cols=())) -> DataFrame:
    """Expanding folds by position: test blocks of ``n div (k + 1)`` rows at the end.

    Fold ``f`` tests positions ``n - (k - f + 1) * size + 1 .. n - (k - f) * size`` and
    trains on every earlier position; the remainder goes to the first training set.
    """
    ids = list(spec.id_cols)
    ranked = rank_series(rows, spec)
    size = F.floor(F.col("n") / (k + 1))
    tagged = ranked.select("*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"),
                           size.alias("size"))
    lo = F.col("n") - (F.lit(k) - F.col("fold") + 1) * F.col("size")
    hi = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("size")
    rn = F.col("rn")
    tagged = tagged.where((F.col("size") > 0) & (rn <= hi))
    return tagged.select(*ids, "date", F.col("fold").cast("int").alias("fold"),
                         F.when(rn <= lo, F.lit("train")).otherwise(F.lit("test")).alias("role"),
                         rn.cast("int").alias("pos"))
