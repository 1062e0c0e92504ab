"""Forecast errors at twelve levels of the sales hierarchy, weighted by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators import baselines
from tidecast.session import spread
from tidecast.spec import BASELINE_MODELS, FoldSpec, SeriesSpec

# The keys that each level sums by, from everything down to single series.
LEVELS = (
    (), ("state_id",), ("store_id",), ("cat_id",), ("dept_id",), ("state_id", "cat_id"),
    ("state_id", "dept_id"), ("store_id", "cat_id"), ("store_id", "dept_id"), ("item_id",),
    ("item_id", "state_id"), ("id",),
)
_KEYS = ("state_id", "store_id", "cat_id", "dept_id", "item_id", "id")


def _by_level(rows: DataFrame, sums: list[str]) -> DataFrame:
    """``level, group, date`` and summed columns, one row per group and date of every level.

    All levels come from one pass. Rows are summed up before they are shuffled, so the
    levels with few groups add little.
    """
    keys = F.array(*[F.struct(
        F.lit(number).alias("level"),
        F.to_json(F.array(*[F.col(k).cast("string") for k in level])).alias("group"))
        for number, level in enumerate(LEVELS, 1)])
    return rows.select(F.inline(keys), "date", *sums).groupBy("level", "group", "date").agg(
        *[F.sum(c).alias(c) for c in sums])


def score_hierarchy(panel: DataFrame, priced: DataFrame, horizon: int = 28) -> DataFrame:
    """``level, model, groups, weighted_error`` of the baselines on the last ``horizon`` dates.

    ``panel`` has dated rows with the hierarchy's keys, ``priced`` a price per series and date.
    A group's error is the root of its mean squared test error over its mean squared change from
    day to day in the history, from its first sale on. Groups that never change are left out.
    The others weigh by their revenue on the last ``horizon`` dates of the history; null if a
    level has no revenue. Missing sales count as 0, missing prices too.
    """
    rows = spread(panel.select(*_KEYS, "date", F.coalesce("sales", F.lit(0)).cast("double")
                               .alias("sales")), "id")
    dates = panel.select("date").distinct().orderBy(F.desc("date")).limit(2 * horizon)
    # One date, the last of the history, and the first of those that count for the revenue.
    bounds = [r["date"] for r in dates.collect()]
    if len(bounds) <= horizon:
        return panel.sparkSession.createDataFrame(
            [], "level int, model string, groups bigint, weighted_error double")
    end, start = bounds[horizon], bounds[-1]

    prices = priced.where(F.col("date").between(F.lit(start), F.lit(end))).select(
        "id", "date", F.coalesce("sell_price", F.lit(0.0)).alias("price"))
    # Only the days that count for the revenue need their prices.
    counted = rows.where(F.col("date").between(F.lit(start), F.lit(end))).join(
        prices.hint("merge"), ["id", "date"], "left").select(
        *_KEYS, "date", "sales", (F.col("sales") * F.coalesce("price", F.lit(0.0))).alias("revenue"))
    history = rows.where(F.col("date") < F.lit(start)).select(
        *_KEYS, "date", "sales", F.lit(0.0).alias("revenue")).unionByName(counted)
    spec = SeriesSpec(id_cols=_KEYS)
    tails = baselines.fold_tails(baselines.rank_series(rows, spec), spec,
                                 FoldSpec(n_splits=1, horizon=horizon))
    steps = baselines.fold_steps(tails, spec).groupBy(*_KEYS, "date").pivot(
        "model", list(BASELINE_MODELS)).agg(F.first("pred"))
    test = rows.where(F.col("date") > F.lit(end)).join(
        steps.hint("merge"), [*_KEYS, "date"]).select(*_KEYS, "date", "sales", *BASELINE_MODELS)

    in_group = Window.partitionBy("level", "group").orderBy("date")
    change = F.col("sales") - F.lag("sales").over(in_group)
    scales = (spread(_by_level(history, ["sales", "revenue"]), "level", "group")
              .withColumn("sold", F.max(F.col("sales") > 0).over(
                  in_group.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("change", F.when(F.col("sold"), change))
              .groupBy("level", "group").agg(F.avg(F.col("change") * F.col("change")).alias("scale"),
                                             F.sum("revenue").alias("revenue"))
              .where("scale > 0"))

    def squared(model: str):
        gap = F.col("sales") - F.col(model)
        return F.avg(gap * gap).alias(model)

    errors = _by_level(test, ["sales", *BASELINE_MODELS]).groupBy("level", "group").agg(
        *map(squared, BASELINE_MODELS))
    scored = errors.join(scales.hint("merge"), ["level", "group"]).select(
        "level", "revenue", F.inline(F.array(*[F.struct(
            F.lit(m).alias("model"), F.sqrt(F.col(m) / F.col("scale")).alias("error"))
            for m in BASELINE_MODELS])))
    return scored.groupBy("level", "model").agg(
        F.count(F.lit(1)).alias("groups"),
        F.try_divide(F.sum(F.col("revenue") * F.col("error")), F.sum("revenue"))
        .alias("weighted_error"))
