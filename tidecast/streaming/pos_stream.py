"""Incremental totals from the point-of-sale feed with Structured Streaming.

Each micro-batch of valid lines goes through three folders below the job's state folder
and table:

- ``ledger``: the ids of all lines counted so far, by the day the line was recorded. A
  re-sent line repeats its ``recorded_at``, so only the days a batch touches are read, and
  a copy is recognized however late it comes and in whatever order files land.
- ``changes``: what each batch adds to every key, by month of sale and batch.
- the table: current totals by year and month. The months that a batch touches are added
  up again from ``changes`` and replaced.

Ledger and changes are keyed by the batch number, so a batch that is replayed after a
failure replaces its own rows, and the table is never read to compute the table. Spark keeps
no state between batches apart from the source's progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import discard, materialize
from tidecast.sources.pos_feed import POS_SCHEMA, clean_key, tag_lines

# How each published column follows from the lines of a batch, and from its changes.
LINE_TOTALS = {"units": F.sum, "lines": F.sum, "last_recorded_at": F.max}


def read_feed_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(POS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def valid_line_stream(raw: DataFrame) -> DataFrame:
    """Valid typed lines as delivered, copies included."""
    return tag_lines(raw).where(F.col("reason").isNull()).select(
        "line_id", F.col("sale_date").alias("date"),
        clean_key(F.col("store_id")).alias("store_id"),
        clean_key(F.col("item_id")).alias("item_id"),
        F.col("sales").alias("units"), F.lit(1).cast("bigint").alias("lines"),
        F.col("recorded_at").alias("last_recorded_at"))


def _replace(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Write ``rows``, replacing only the partitions they have."""
    (rows.hint("rebalance", *parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def uncounted(lines: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The lines of a batch that no earlier batch has counted.

    Of the ledger only the days on which the batch's lines were recorded are read: they are
    listed first, so that they become a filter on its partitions.
    """
    days = [row["recorded"] for row in lines.select("recorded").distinct().collect()]
    counted = lines.sparkSession.read.parquet(ledger).where(
        F.col("recorded").isin(days) & (F.col("batch") < batch_id))
    return lines.join(counted, ["recorded", "line_id"], "left_anti")


def _upsert(table: str, state: str, keys: list[str], columns: list[str]):
    """``foreachBatch`` function that adds a batch's new lines to the totals by ``keys``."""
    ledger, changes = os.path.join(state, "ledger"), os.path.join(state, "changes")
    totals = [LINE_TOTALS[c](c).alias(c) for c in columns]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["line_id"]).withColumns({
            "recorded": F.to_date("last_recorded_at"), "batch": F.lit(batch_id)})
        if table_exists(spark, ledger):
            lines = uncounted(lines, ledger, batch_id)
        lines, path = materialize(lines)
        if not lines.isEmpty():
            _replace(lines.select("line_id", "recorded", "batch"), ledger, ["recorded", "batch"])
            months = {"year": F.year("date"), "month": F.month("date")}
            added = lines.groupBy(*keys, "batch").agg(*totals).withColumns(months)
            _replace(added, changes, ["year", "month", "batch"])
            touched = lines.select(*(c.alias(n) for n, c in months.items())).distinct()
            current = (spark.read.parquet(changes).where(F.col("batch") <= batch_id)
                       .join(touched, ["year", "month"], "left_semi")
                       .groupBy(*keys, "year", "month").agg(*totals))
            _replace(current, table, ["year", "month"])
        discard(path)

    return write


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _run(raw_stream: DataFrame, table: str, checkpoint: str, keys: list[str],
         columns: list[str]) -> None:
    """Process everything available; progress and batch records live under ``checkpoint``."""
    query = (valid_line_stream(raw_stream).writeStream
             .option("checkpointLocation", os.path.join(checkpoint, "progress"))
             .foreachBatch(_upsert(table, os.path.join(checkpoint, "batches"), keys, columns))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_daily_totals(raw_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Process everything available, upserting ``date, units, lines, last_recorded_at``."""
    _run(raw_stream, table, checkpoint, ["date"], ["units", "lines", "last_recorded_at"])


def run_panel_upsert(raw_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Process everything available, upserting per (store, item, date) unit totals."""
    _run(raw_stream, table, checkpoint, ["store_id", "item_id", "date"], ["units", "lines"])
