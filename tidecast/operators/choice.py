"""The best baseline of every series by backtest, and forecasts from a saved choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators import baselines
from tidecast.spec import BASELINE_MODELS, FoldSpec, SeriesSpec

TIE_DECIMALS = 6


def choose_baselines(rows: DataFrame, folds: FoldSpec = FoldSpec()) -> DataFrame:
    """``id, model, score``: each series' baseline with the least mean RMSE over its folds.

    A model without an RMSE in some fold is no candidate. Scores equal to six decimals tie,
    and ties go to the simpler model. A series too short for a fold takes the naive forecast,
    without a score.
    """
    scored = (baselines.backtest(rows, folds=folds).groupBy("id", "model")
              .agg(F.avg("RMSE").alias("score"), F.count_if(F.col("RMSE").isNull()).alias("gaps"))
              .where("gaps = 0"))
    place = F.array_position(F.array(*map(F.lit, BASELINE_MODELS)), F.col("model"))
    best = scored.groupBy("id").agg(F.min(F.struct(
        F.round("score", TIE_DECIMALS).alias("rounded"), place.alias("place"), "model", "score"))
        .alias("best"))
    return rows.select("id").distinct().join(best, "id", "left").select(
        "id", F.coalesce("best.model", F.lit(BASELINE_MODELS[0])).alias("model"),
        F.col("best.score").alias("score"))


def forecast_chosen(rows: DataFrame, choices: DataFrame, last_date, horizon: int = 28) -> DataFrame:
    """Forecasts of the ``horizon`` days after ``last_date`` by each series' chosen model.

    Columns ``id, date, step, model, score, pred``; ``last_date`` is a column or a date.
    """
    day = last_date if hasattr(last_date, "alias") else F.lit(last_date)
    steps = baselines.future_forecasts(rows, horizon=horizon).drop("date")
    return steps.join(choices, ["id", "model"]).select(
        "id", F.date_add(day, F.col("step")).alias("date"), F.col("step").cast("int").alias("step"),
        "model", "score", "pred")


def error_ranges(rows: DataFrame, choices: DataFrame, folds: FoldSpec = FoldSpec(),
                 low: float = 0.1, high: float = 0.9) -> DataFrame:
    """``id, low_error, high_error, coverage`` of each series' chosen model in its backtest.

    An error is actual sales minus forecast. The two bounds are quantiles of all errors.
    ``coverage`` is the share of the latest fold's errors that lie between the same quantiles of
    the earlier folds' errors, which shows how far such a range can be trusted.
    """
    spec = SeriesSpec()
    steps = baselines.fold_steps(baselines.fold_tails(
        baselines.rank_series(rows, spec), spec, folds), spec).join(choices, ["id", "model"])
    errors = steps.select("id", "fold", (F.col("actual") - F.col("pred")).alias("error"))
    earlier = F.when(F.col("fold") < folds.n_splits, F.col("error"))
    found = errors.groupBy("id").agg(
        F.percentile("error", low).alias("low_error"), F.percentile("error", high).alias("high_error"),
        F.percentile(earlier, low).alias("low"), F.percentile(earlier, high).alias("high"),
        F.collect_list(F.when(F.col("fold") == folds.n_splits, F.col("error"))).alias("latest"))
    slack = 10.0 ** -TIE_DECIMALS
    inside = F.size(F.filter("latest", lambda e: e.between(F.col("low") - slack, F.col("high") + slack)))
    return found.select("id", "low_error", "high_error", F.when(
        F.col("low").isNotNull(), inside / F.size("latest")).alias("coverage"))
