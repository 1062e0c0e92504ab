"""Global 1-based positions in a sort order without funnelling rows into one task.

A window with an ORDER BY and no PARTITION BY puts every row in one task. Here the
rows are range-partitioned and sorted on the order key, each row takes its index
within its partition, and each partition is offset by the row counts of the
partitions before it. Only the per-partition counts (one row per partition) pass
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import cut_lineage

_PART_BITS = 33   # monotonically_increasing_id keeps the partition id above bit 33


def with_global_position(df: DataFrame, order, name: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the row's 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique key) so that positions are
    reproducible. The sorted rows are checkpointed once, so the counting pass and the
    numbering pass see the same partitions, even after an executor is lost.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(laid.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono")))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select("_part", (F.sum("_rows").over(running) - F.col("_rows"))
                            .alias("_offset"))
    # One row per partition: bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _PART_BITS)
    return joined.select(*df.columns, (F.col("_offset") + local + 1).alias(name))


def exact_median(df: DataFrame, keys, value: str, tiebreak: str,
                 name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` without gathering a group into one task.

    Rows are ordered by (keys, value, tiebreak) across range partitions; a group's
    rows are then consecutive, so each row's rank in its group is its global position
    minus the group's first position. The median is the middle row, or the mean of
    the two middle rows for an even count. NULL values are ignored.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, tiebreak)
    order = [F.col(c).asc_nulls_last() for c in (*keys, value, tiebreak)]
    placed = with_global_position(rows, order, "_pos")
    firsts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_pos").alias("_first"))
    firsts = firsts.toDF(*[f"_key{i}" for i in range(len(keys))], "_n", "_first")
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    ranked = placed.join(firsts, cond).select(
        *keys, value, (F.col("_pos") - F.col("_first") + 1).alias("_r"), "_n")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return middle.groupBy(*keys).agg(F.avg(value).alias(name))
