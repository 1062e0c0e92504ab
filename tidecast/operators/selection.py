"""Choosing, ordering and summarizing series of a daily panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.ordering import with_global_position
from tidecast.spec import SeriesSpec



def select_series(panel: DataFrame, series_id, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Rows of one series with a date, with ``rn`` = position by date.

    ``series_id`` is a text (compared exactly) or a Column such as a scalar subquery.
    The id filter precedes the window, so a literal id reaches the Parquet scan.
    """
    chosen = series_id if isinstance(series_id, Column) else F.lit(series_id)
    rows = panel.where((F.col("id") == chosen) & F.col(spec.date_col).isNotNull())
    w = Window.partitionBy("id").orderBy(spec.date_col)
    return rows.select("id", spec.date_col, spec.target_col,
                       F.row_number().over(w).cast("int").alias("rn"))


def id_frame(spark, ids) -> DataFrame:
    """A one-column ``id`` DataFrame from a list or an existing frame, repeats removed."""
    if isinstance(ids, DataFrame):
        return ids.select("id").distinct()
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "id string")


def restrict_to_series(panel: DataFrame, ids) -> DataFrame:
    """Panel rows whose id is in ``ids`` (a list or a frame with an ``id`` column)."""
    chosen = id_frame(panel.sparkSession, ids)
    if not isinstance(ids, DataFrame):
        chosen = F.broadcast(chosen)   # bounded by the length of the given list
    return panel.join(chosen, "id", "left_semi")


def series_mean(panel: DataFrame, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Per series: mean of non-null target, non-null days and null days."""
    y = F.col(spec.target_col)
    return (panel.where(F.col(spec.date_col).isNotNull())
            .groupBy(*spec.id_cols)
            .agg(F.avg(y).alias("mean_sales"), F.count(y).alias("days"),
                 F.count_if(y.isNull()).alias("null_days")))


def top_n_series(panel: DataFrame, n: int = 10, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """The ``n`` series of highest mean sales, ties by id; NULL means last. Adds ``rank``."""
    means = series_mean(panel, spec)
    order = [F.col("mean_sales").desc_nulls_last(), F.col("id").asc_nulls_last()]
    top = means.orderBy(*order).limit(n)   # planned as a top-k, not a full sort
    # The window sees at most n rows.
    return top.select("id", "mean_sales", F.row_number().over(Window.orderBy(*order))
                      .cast("int").alias("rank"))


def first_n_series(panel: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` series by store, item and id (nulls last). Adds ``rank``."""
    order = [F.col(c).asc_nulls_last() for c in ("store_id", "item_id", "id")]
    keys = panel.select("id", "store_id", "item_id").distinct()
    top = keys.orderBy(*order).limit(n)
    return top.select("id", "store_id", "item_id",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def distinct_series(panel: DataFrame) -> DataFrame:
    """One row per series: hierarchy keys, first and last date, number of dates."""
    rows = panel.where(F.col("date").isNotNull())
    keys = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
    return rows.groupBy("id").agg(
        *[F.min(k).alias(k) for k in keys],
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"))


def sort_panel(panel: DataFrame) -> DataFrame:
    """Panel ordered by store, item, date (nulls last), then id, with positions.

    ``pos`` is the global 1-based position, ``series_pos`` the one within the series. Rows
    are numbered in range partitions, so no task sees more than its share.
    """
    in_series = Window.partitionBy("id").orderBy(F.col("date").asc_nulls_last(),
                                                 F.col("d").asc_nulls_last())
    numbered = panel.select("id", "d", "store_id", "item_id", "date",
                            F.row_number().over(in_series).cast("int").alias("series_pos"))
    order = [F.col(c).asc_nulls_last() for c in ("store_id", "item_id", "date", "id", "d")]
    return with_global_position(numbered, order).select(
        "id", "d", "store_id", "item_id", "date", "pos", "series_pos").orderBy("pos")


def series_profile(panel: DataFrame) -> DataFrame:
    """Per series data-quality profile in one shuffle.

    Zero runs are found with a running count of non-zero rows (NULL rows break a
    run): zero rows sharing that count form one run. A second aggregation on
    (id, run key) reuses the partitioning of the window.
    """
    rows = panel.where(F.col("date").isNotNull())
    y = F.col("sales")
    w = Window.partitionBy("id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    breaks = F.sum(F.when(y == 0, 0).otherwise(1)).over(w)
    keyed = rows.select("id", "date", "sales", breaks.alias("run_key"))
    per_run = keyed.groupBy("id", "run_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(y.isNull()).alias("null_days"),
        F.count_if(y == 0).alias("zero_days"),
        F.min(F.when(y > 0, F.col("date"))).alias("first_sale"),
        F.sum(y).alias("total"))
    prof = per_run.groupBy("id").agg(
        F.sum("days").alias("days"), F.sum("null_days").alias("null_days"),
        F.sum("zero_days").alias("zero_days"), F.min("first_sale").alias("first_sale"),
        F.max("zero_days").cast("int").alias("longest_zero_run"),
        F.sum("total").alias("total"))
    nonnull = F.col("days") - F.col("null_days")
    return prof.select(
        "id", "days", "null_days", "zero_days",
        F.when(nonnull > 0, F.col("zero_days") / nonnull).alias("zero_share"),
        "first_sale", "longest_zero_run", "total")


def weekly_rollup(panel: DataFrame, keys=("store_id", "dept_id")) -> DataFrame:
    """Units per ``keys`` and calendar week: the table reporting tools read.

    Partial aggregation runs before the shuffle, so a busy store or department adds
    at most one row per task to it.
    """
    rows = panel.where(F.col("date").isNotNull())
    return rows.groupBy(*keys, "wm_yr_wk").agg(
        F.min("date").alias("week_start"),
        F.count_distinct("id").alias("series"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("sales").isNull()).alias("null_days"),
        F.sum("sales").alias("units"))
