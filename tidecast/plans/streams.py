"""Streaming jobs over the point-of-sale feed, run to completion of the available input.

The source folder is watched as a file stream; each call processes the files that
arrived since the last call (progress lives in the checkpoint folder) and returns
the current table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidecast.session import data_key, output_dir
from tidecast.streaming import pos_stream

DAILY_COLUMNS = ("date", "units", "lines", "last_recorded_at")
PANEL_COLUMNS = ("store_id", "item_id", "date", "year", "month", "units", "lines")


def _base(spark: SparkSession, job: str, source_dir: str) -> str:
    return output_dir(spark, job, data_key(source_dir))


def _read(spark: SparkSession, table: str, columns, schema: str) -> DataFrame:
    if not pos_stream.table_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*columns)


def stream_daily_totals(spark: SparkSession, data_dir: str, table: str | None = None,
                        checkpoint: str | None = None, glob: str = "pos_sales*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep total units, distinct lines and latest arrival per sale date current."""
    base = _base(spark, "stream_daily_totals", data_dir)
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    raw = pos_stream.read_feed_stream(spark, data_dir, glob, files_per_trigger)
    pos_stream.run_daily_totals(raw, table, checkpoint)
    return _read(spark, table, DAILY_COLUMNS,
                 "date date, units bigint, lines bigint, last_recorded_at timestamp")


def stream_panel_upsert(spark: SparkSession, data_dir: str, table: str | None = None,
                        checkpoint: str | None = None, glob: str = "pos_sales*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Upsert per (store, item, day) totals into a year/month partitioned table."""
    base = _base(spark, "stream_panel_upsert", data_dir)
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")
    raw = pos_stream.read_feed_stream(spark, data_dir, glob, files_per_trigger)
    pos_stream.run_panel_upsert(raw, table, checkpoint)
    return _read(spark, table, PANEL_COLUMNS,
                 "store_id string, item_id string, date date, year int, month int, "
                 "units bigint, lines bigint")
