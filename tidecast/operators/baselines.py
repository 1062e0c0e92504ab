"""Baseline forecasters and their rolling-origin backtest, as one Spark plan.

With ``n`` distinct dates in a series and its rows numbered ``rn = 1..n`` by date,
fold ``f`` of ``k`` trains on ``rn <= t`` with ``t = n - (k - f + 1) * h`` and tests on
``t < rn <= t + h``. A fold with ``t < 1`` does not exist.

Forecasts use only training rows:

- naive               repeats the value at ``rn = t``;
- moving_avg_W        repeats the mean of the last ``W`` training values (all, if fewer);
- seasonal_naive_S    cycles through the last ``S`` training values, in date order.

A NULL among the values a forecast uses makes it NULL; a seasonal forecast needs at
least ``S`` training values.

Plan shape: one shuffle on the series key (the window that numbers the rows). The
fold aggregation, the step expansion and the per-model metrics all group on keys
that include the series key, so Spark reuses that hash partitioning instead of
shuffling again. Each (series, fold) group holds at most ``max(W, S) + h + 1`` rows,
so a series' length never lands in one task beyond its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions import metrics as M
from tidecast.functions.windows import series_window
from tidecast.spec import FoldSpec, SeriesSpec


def model_names(window: int = 7, season: int = 7) -> tuple[str, str, str]:
    return ("naive", f"moving_avg_{window}", f"seasonal_naive_{season}")


def rank_series(panel: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``ids, date, y, rn, n``: rows numbered by date within each series."""
    ids = list(spec.id_cols)
    w = series_window(ids, spec.date_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return panel.where(F.col(spec.date_col).isNotNull()).select(
        *ids,
        F.col(spec.date_col).alias("date"),
        F.col(spec.target_col).alias("y"),
        F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )


def _tail_aggregates(t: Column, window: int, season: int) -> list[Column]:
    """Forecast inputs from the training tail ending at row ``t``."""
    rn, y = F.col("rn"), F.col("y")
    in_window = (rn > t - window) & (rn <= t)
    naive = F.max(F.when(rn == t, y)).cast("double")
    moving = F.when(F.count_if(in_window & y.isNull()) == 0,
                    F.avg(F.when(in_window, y)))
    tail = F.array(*[F.max(F.when(rn == t - season + 1 + j, y)).cast("double")
                     for j in range(season)])
    seasonal = F.when(F.max(t) >= season, tail)
    return [naive.alias("naive"), moving.alias("moving"), seasonal.alias("seasonal")]


def fold_tails(ranked: DataFrame, spec: SeriesSpec, folds: FoldSpec = FoldSpec(),
               window: int = 7, season: int = 7) -> DataFrame:
    """One row per (series, fold): bounds, forecast inputs and the test actuals.

    ``test`` is an array of ``(step, date, y)`` of at most ``horizon`` elements.
    """
    ids = list(spec.id_cols)
    k, h = folds.n_splits, folds.horizon
    reach = max(window, season)
    fold = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    tagged = ranked.select("*", fold).withColumn(
        "t", F.col("n") - (F.lit(k) - F.col("fold") + 1) * h)
    min_train = folds.min_train_size if folds.enforce_min_train else 1
    rn, t = F.col("rn"), F.col("t")
    tagged = tagged.where((t >= min_train) & (((rn > t - reach) & (rn <= t + h)) | (rn == 1)))
    test_row = F.when((rn > t) & (rn <= t + h),
                      F.struct((rn - t).cast("int").alias("step"), F.col("date"), F.col("y")))
    return tagged.groupBy(*ids, "fold").agg(
        F.min(F.when(rn == 1, F.col("date"))).alias("fold_start"),
        F.max(F.when(rn == t, F.col("date"))).alias("fold_end"),
        F.max(t).cast("int").alias("n_train"),
        *_tail_aggregates(t, window, season),
        F.array_sort(F.collect_list(test_row)).alias("test"),
    )


def _model_preds(window: int, season: int) -> Column:
    """Array of ``(model, pred)`` for the current ``step``."""
    names = model_names(window, season)
    seasonal = F.element_at(F.col("seasonal"), ((F.col("step") - 1) % season) + 1)
    return F.array(
        F.struct(F.lit(names[0]).alias("model"), F.col("naive").alias("pred")),
        F.struct(F.lit(names[1]).alias("model"), F.col("moving").alias("pred")),
        F.struct(F.lit(names[2]).alias("model"), seasonal.alias("pred")),
    )


def fold_steps(tails: DataFrame, spec: SeriesSpec, window: int = 7, season: int = 7) -> DataFrame:
    """One row per (series, fold, model, step): ``date, actual, pred``."""
    ids = list(spec.id_cols)
    steps = tails.select(*ids, "fold", "fold_start", "fold_end", "naive", "moving", "seasonal",
                         F.inline("test"))
    return steps.select(*ids, "fold", "fold_start", "fold_end", "step", "date",
                        F.col("y").alias("actual"),
                        F.inline(_model_preds(window, season)))


def backtest(panel: DataFrame, spec: SeriesSpec = SeriesSpec(), folds: FoldSpec = FoldSpec(),
             window: int = 7, season: int = 7, with_offset: bool = False) -> DataFrame:
    """Metrics per (series, model, fold) with ``fold_start`` and ``fold_end``.

    A NULL actual or forecast anywhere in a fold makes that fold's metrics NULL.
    """
    ids = list(spec.id_cols)
    steps = fold_steps(fold_tails(rank_series(panel, spec), spec, folds, window, season),
                       spec, window, season)
    y = F.col("actual").cast("double")
    return steps.groupBy(*ids, "model", "fold", "fold_start", "fold_end").agg(
        *M.standard_metrics(y, F.col("pred"), with_offset=with_offset))


def summarize_backtest(results: DataFrame) -> DataFrame:
    """Unweighted mean of each metric over folds per model, ordered by RMSE then model."""
    return (results.groupBy("model")
            .agg(*[F.avg(m).alias(m) for m in ("MAE", "RMSE", "MAPE", "SMAPE")],
                 F.count(F.lit(1)).cast("int").alias("folds"))
            .orderBy(F.col("RMSE").asc_nulls_last(), "model"))


def future_forecasts(panel: DataFrame, spec: SeriesSpec = SeriesSpec(), horizon: int = 28,
                     window: int = 7, season: int = 7) -> DataFrame:
    """Forecasts of the ``horizon`` days after each series' last date, per model.

    Columns ``ids, model, step, date, pred``; the date is the last date plus ``step`` days.
    """
    ids = list(spec.id_cols)
    ranked = rank_series(panel, spec)
    reach = max(window, season)
    t = F.col("n")
    tails = (ranked.where(F.col("rn") > F.col("n") - reach)
             .groupBy(*ids)
             .agg(F.max("date").alias("last_date"), *_tail_aggregates(t, window, season)))
    steps = tails.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*ids, "step", F.date_add("last_date", F.col("step")).alias("date"),
                        F.inline(_model_preds(window, season)))


def holdout_metrics(panel: DataFrame, spec: SeriesSpec = SeriesSpec(), horizon: int = 28,
                    window: int = 7, season: int = 7) -> DataFrame:
    """Baselines scored on each series' last ``horizon`` rows, with both MAPE variants."""
    ids = list(spec.id_cols)
    res = backtest(panel, spec, FoldSpec(n_splits=1, horizon=horizon), window, season,
                   with_offset=True)
    return res.select(*ids, "model", "MAE", "RMSE", "MAPE", "MAPE_offset", "SMAPE")
