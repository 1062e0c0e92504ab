"""Exponential smoothing with a weekly season, fitted to each series by a small grid search.

A series is one array in date order, and the state (level and season) is carried through it by
an array aggregate, so nothing leaves Spark's own expressions. A series has one element per
day, which bounds the array however many series there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions import calendar as C

RATES = (0.01, 0.05, 0.1, 0.3)


def smoothed_state(training: Column, alpha: Column, gamma: Column) -> Column:
    """``level``, ``season`` (Monday first) and ``loss`` after the ``(sales, dow)`` of ``training``.

    The first value is the first level. With each later one the level grows by ``alpha`` and
    its weekday's season by ``gamma`` times the error of the forecast; ``loss`` sums the squares.
    """
    def follow(state: Column, row: Column) -> Column:
        error = row["sales"] - (state["level"] + F.get(state["season"], row["dow"]))
        return F.struct(
            (state["level"] + alpha * error).alias("level"),
            F.transform(state["season"], lambda s, day: F.when(
                day == row["dow"], s + gamma * error).otherwise(s)).alias("season"),
            (state["loss"] + error * error).alias("loss"))

    start = F.struct(F.get(training, F.lit(0))["sales"].alias("level"),
                     F.array_repeat(F.lit(0.0), 7).alias("season"), F.lit(0.0).alias("loss"))
    return F.aggregate(F.slice(training, 2, F.greatest(F.size(training), F.lit(1))), start, follow)


def smoothing_forecast(rows: DataFrame, horizon: int = 28, rates=RATES) -> DataFrame:
    """Forecasts ``id, date, sales, alpha, gamma, pred`` of each series' last ``horizon`` rows.

    Earlier rows with sales train. Of all pairs of rates the one with the least squared error
    is used, of equal ones that with the smaller ``alpha``, then ``gamma``. Series without a
    training value are left out.
    """
    back = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("date")))
    row = F.struct("date", F.col("sales").cast("double").alias("sales"), C.dow("date").alias("dow"))
    units = F.struct("date", "sales", C.dow("date").alias("dow"))
    series = rows.select("*", back.alias("back")).groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(
            (F.col("back") > horizon) & F.col("sales").isNotNull(), row))).alias("training"),
        F.collect_list(F.when(F.col("back") <= horizon, units)).alias("test")).where(
        F.size("training") > 0)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("alpha"), F.lit(g).alias("gamma"))
                                for a in rates for g in rates]))
    tried = series.select("id", "training", pairs.alias("rate")).select(
        "id", "rate", smoothed_state(F.col("training"), F.col("rate.alpha"), F.col("rate.gamma"))
        .alias("state"))
    best = tried.groupBy("id").agg(F.min(F.struct(
        F.col("state.loss").alias("loss"), "rate", "state")).alias("best"))
    # Both sides are grouped by id already, so the join needs no further shuffle.
    return series.select("id", "test").join(best, "id").select(
        "id", "best.rate.*", "best.state.level", "best.state.season", F.inline("test")).select(
        "id", "date", "sales", "alpha", "gamma",
        (F.col("level") + F.get("season", F.col("dow"))).alias("pred"))
