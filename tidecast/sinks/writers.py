"""Writers for the curated panel, small reports and prediction files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CURATED_ORDER = ("year", "month", "store_id", "item_id", "date")


def in_months(partitions) -> Column:
    """Whether a row's year and month are among the given pairs."""
    pairs = [(int(y), int(m)) for y, m in partitions]
    cond = F.lit(False)
    for y, m in pairs:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def write_curated(panel: DataFrame, path: str, partitions=None,
                  files_per_partition: int = 1) -> None:
    """Write dated panel rows as Parquet partitioned by ``year, month``.

    Only the partitions present in this write are replaced (dynamic partition
    overwrite), so a rerun with the same input is idempotent and other months stay
    untouched. ``partitions`` limits the write to chosen (year, month) pairs.

    With ``files_per_partition=1`` each month is one file sorted by store, item and
    date. For very large months use ``files_per_partition > 1``: rows are then
    range-partitioned on the same sort key, so every file is sorted and the files of
    a month cover disjoint, ordered key ranges.
    """
    rows = panel.where(F.col("date").isNotNull() & F.col("year").isNotNull()
                       & F.col("month").isNotNull())
    if partitions is not None:
        rows = rows.where(in_months(partitions))
    if files_per_partition <= 1:
        laid_out = rows.repartition("year", "month")
    else:
        n = max(1, files_per_partition)
        laid_out = rows.repartitionByRange(n * 64, *CURATED_ORDER)
    (laid_out.sortWithinPartitions(*CURATED_ORDER)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month")
     .parquet(path))


def partition_summary(spark: SparkSession, path: str, partitions=None) -> DataFrame:
    """Rows, distinct series and sales total per written partition, read back from disk."""
    data = spark.read.parquet(path)
    if partitions is not None:
        data = data.where(in_months(partitions))
    return (data.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("series"),
                 F.sum("sales").alias("sales_total"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "series",
                    "sales_total"))


def write_report(df: DataFrame, path: str, order_by) -> None:
    """A small table as one headed CSV file, sorted; ``path`` must not exist yet."""
    (df.repartition(1).sortWithinPartitions(*order_by)
     .write.option("header", True).csv(path))


def write_ranking(df: DataFrame, path: str, order_by) -> None:
    """A table of any size as headed CSV files that are sorted one after the other."""
    df.orderBy(*order_by).write.option("header", True).csv(path)


def write_predictions(preds: DataFrame, path: str) -> None:
    """Predictions of one batch; rows carry ``run_id`` and ``id``.

    Files are range-partitioned and sorted by series and date, so their number follows
    the amount of data and not the number of series.
    """
    (preds.repartitionByRange("id", "date").sortWithinPartitions("id", "date")
     .write.mode("append").option("header", True).csv(path))


def write_run_predictions(preds: DataFrame, path: str) -> None:
    """Predictions ``run, id, date, pred`` as headed CSV files, in a folder for each run.

    Rows are sorted by run and series over all files, so a large run spreads over many.
    """
    (preds.select("run", "id", "date", "pred").repartitionByRange("run", "id", "date")
     .sortWithinPartitions("run", "id", "date")
     .write.mode("append").option("header", True).partitionBy("run").csv(path))
