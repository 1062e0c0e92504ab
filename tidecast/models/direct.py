"""Boosted trees that forecast several weeks ahead without any later sales.

One model serves all series. It learns from past origins: what was known on a day, and how far
each of the days after it was from the recent mean of its weekday. So a forecast uses sales up
to its origin, and of the forecast day only the calendar. Models are fitted by MLlib, saved as pipelines, and forecasts
are made from the saved ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.functions import calendar as C
from tidecast.functions.windows import series_window
from tidecast.operators.features import event_column, snap_column
from tidecast.sources.calendar import normalize_calendar

SPANS = (7, 28, 56)          # rows of the recent means
FEATURES = ("same_weekday", "mean_7", "mean_28", "size", "step", "dow", "dom", "month", "snap",
            "is_event")


def known_at(panel: DataFrame, calendar: DataFrame, origins: list[dt.date],
             horizon: int = 28) -> DataFrame:
    """One row per series, origin and day of the ``horizon`` after it, with its features.

    Sales are given relative to ``scale``, the recent level of the series. Gaps are bridged by
    the mean of all earlier sales; only a series without any has a null ``scale``. One window
    per series yields all features, of which the rows at the origins are kept.
    """
    w = series_window(["id"], "date")
    recent = {n: F.avg("sales").over(w.rowsBetween(1 - n, 0)) for n in SPANS}
    weekdays = F.array(*[F.avg(F.when(C.dow("date") == day, F.col("sales"))).over(
        w.rowsBetween(1 - SPANS[-1], 0)) for day in range(7)])
    before = F.avg("sales").over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = panel.select("id", "state_id", "date", before.alias("before"), weekdays.alias("weekdays"),
                        *[mean.alias(f"recent_{n}") for n, mean in recent.items()])
    rows = rows.where(F.col("date").isin(origins)).withColumnRenamed("date", "origin")
    steps = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("date", F.date_add("origin", F.col("step")))
    level = F.coalesce(f"recent_{SPANS[-1]}", "before")
    steps = steps.withColumns({
        "dow": C.dow("date"), "dom": F.dayofmonth("date"), "month": F.month("date"),
        "scale": F.abs(level) + 1.0})
    cal = normalize_calendar(calendar).drop("d", "wm_yr_wk", "year", "month")
    flagged = steps.join(F.broadcast(cal), "date", "left")      # a row per calendar day

    def relative(value):
        return F.coalesce(value, level) / F.col("scale")

    return flagged.select(
        "id", "origin", "date", "step", "scale",
        relative(F.get("weekdays", F.col("dow"))).alias("same_weekday"),
        relative(F.col("recent_7")).alias("mean_7"), relative(F.col("recent_28")).alias("mean_28"),
        F.log("scale").alias("size"), "dow", "dom", "month",
        snap_column(cal.columns).alias("snap"), event_column(cal.columns).alias("is_event"))


def with_sales(known: DataFrame, actuals: DataFrame) -> DataFrame:
    """The rows of ``known`` that have sales in ``actuals`` and a scale, with these sales.

    Both sides grow with the number of series, however small their files look, so neither is
    sent whole to every task.
    """
    return known.join(actuals.select("id", "date", "sales").hint("merge"), ["id", "date"]).where(
        F.col("sales").isNotNull() & F.col("scale").isNotNull())


def fit(known: DataFrame, actuals: DataFrame, path: str, trees: int = 60, depth: int = 4) -> int:
    """Fit to all rows of ``known`` that have sales in ``actuals`` and save the model at ``path``.

    The latest origin is held out to choose the number of trees, which is returned. All series
    count alike, as errors are relative to their scale: weighing by units sold would let the
    trees follow the accidents of the busiest few.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    spark = known.sparkSession
    rows = with_sales(known, actuals)
    last = rows.select(F.max("origin")).scalar()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select(*FEATURES, "id", "date",
                       (F.col("sales") / F.col("scale") - F.col("same_weekday")).alias("target"),
                       (F.col("origin") == last).alias("held_out"))
    # The same rows in the same places, whatever else the tables hold: equal data, equal trees.
    rows = rows.repartition(parts, "id").sortWithinPartitions("id", "date")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(labelCol="target", validationIndicatorCol="held_out", validationTol=0.001,
                     maxIter=trees, maxDepth=depth, minInstancesPerNode=100, stepSize=0.1,
                     seed=42)]).fit(rows)
    model.write().save(path)
    return model.stages[-1].getNumTrees


def forecast(spark: SparkSession, path: str, known: DataFrame) -> DataFrame:
    """``id, origin, date, step, pred`` from the model saved at ``path``; never below 0.

    Null for series without any sales up to the origin.
    """
    from pyspark.ml import PipelineModel
    ready = known.na.fill(0.0, list(FEATURES))
    done = PipelineModel.load(path).transform(ready)
    return done.select("id", "origin", "date", "step", F.when(
        F.col("scale").isNotNull(), F.greatest(
            F.lit(0.0), (F.col("prediction") + F.col("same_weekday")) * F.col("scale")))
        .alias("pred"))
