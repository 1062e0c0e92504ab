"""Incremental loads: each run adds what is new and leaves the rest as it is.

Jobs take the paths of landed files and of the dataset they keep. A dataset's own records say
what it holds, so a load can be repeated at any time, also after one that was interrupted.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions import metrics as M
from tidecast.operators import reshape
from tidecast.session import cut_lineage, new_run_id
from tidecast.sinks import writers
from tidecast.sources import price_export
from tidecast.sources.calendar import read_calendar_csv
from tidecast.sources.wide_sales import day_columns, key_columns, read_wide_csv, spread_series

# --- the curated panel ---------------------------------------------------------------


def curate_csv(spark: SparkSession, wide_csv: str, calendar_csv: str, path: str) -> None:
    """Publish the panel of a wide sales file at ``path``, partitioned by year and month."""
    calendar = read_calendar_csv(spark, calendar_csv)
    writers.write_curated(reshape.curate_panel(
        spread_series(read_wide_csv(spark, wide_csv)), calendar), path)


def extend_panel(spark: SparkSession, wide_csv: str, calendar_csv: str,
                 path: str) -> list[tuple[int, int]]:
    """Add the days of a later wide file that the panel at ``path`` lacks.

    Only months that gain rows are rewritten, with the rows they had; they are returned. Days
    are known by their labels, so the order of columns doesn't matter, and of the file only the
    new days' columns are read.
    """
    wide = read_wide_csv(spark, wide_csv)
    # One label per day, however many series there are.
    held = {row["d"] for row in spark.read.parquet(path).select("d").distinct().collect()}
    days = [name for name in day_columns(wide.columns) if name not in held]
    if not days:
        return []
    added = cut_lineage(reshape.dated(reshape.curate_panel(
        spread_series(wide.select(*key_columns(wide), *days)), read_calendar_csv(spark, calendar_csv))))
    months = [tuple(row) for row in added.select("year", "month").distinct().collect()]
    if months:
        old = spark.read.parquet(path).select(added.columns)
        kept = cut_lineage(old.where(writers.in_months(months)))    # its files are replaced
        writers.write_curated(kept.unionByName(added), path, months)
    return months


def extend_panel_from_csv(spark: SparkSession, early_csv: str, later_csv: str, calendar_csv: str,
                          path: str) -> DataFrame:
    """Publish the panel of one file, extend it from a later one and sum up every month.

    ``extended`` tells the months that the later file has changed.
    """
    curate_csv(spark, early_csv, calendar_csv, path)
    months = extend_panel(spark, later_csv, calendar_csv, path)
    return writers.partition_summary(spark, path).withColumn(
        "extended", writers.in_months(months))


# --- price exports -------------------------------------------------------------------

_ROWS = "file string, date date, sales bigint, lag_7 double, roll_7 double, sell_price double, " \
        "records bigint, load string"
_LEDGER = "file string, load string"


def _relative(path: Column, folder: str) -> Column:
    """The part of file paths below ``folder``, whatever scheme either is written with."""
    return F.substring_index(path, urlparse(folder).path.rstrip("/") + "/", -1)


def load_exports(spark: SparkSession, landing: str, table: str) -> int:
    """Load the gzip export files below ``landing`` that ``table`` doesn't hold; return how many.

    A load writes its rows first and then records its files. Rows count only if their load is
    recorded, so those of an interrupted load are never seen, and its files are loaded again.
    """
    ledger = os.path.join(table, "ledger")
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)   # the first time
    landed = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.gz").load(landing)
              .select("path", _relative(F.col("path"), landing).alias("file")))
    # Paths only: Spark's reader takes them as a list.
    new = landed.join(spark.read.schema(_LEDGER).parquet(ledger), "file", "left_anti").collect()
    if not new:
        return 0
    load = new_run_id()
    raw = spark.read.csv([row["path"] for row in new], schema=price_export.EXPORT_SCHEMA)
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    named = raw.select(_relative(place, landing).alias("file"), *price_export.EXPORT_FIELDS)
    price_export.merged_days(named).write.parquet(os.path.join(table, "rows", f"load={load}"))
    names = spark.createDataFrame([(row["file"], load) for row in new], _LEDGER)
    names.coalesce(1).write.mode("append").parquet(ledger)
    return len(new)


def _loaded(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    ledger = spark.read.schema(_LEDGER).parquet(os.path.join(table, "ledger"))
    rows = spark.read.schema(_ROWS).parquet(os.path.join(table, "rows"))
    return ledger, rows.join(ledger.select("load").distinct(), "load", "left_semi")


def loaded_exports(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows of all loaded files, one per file and date."""
    return _loaded(spark, table)[1].where("date is not null").drop("load", "records")


def export_report(spark: SparkSession, table: str) -> DataFrame:
    """Per loaded file what arrived: records, unusable dates, days, gaps and missing values."""
    ledger, rows = _loaded(spark, table)
    dated = F.col("date").isNotNull()
    found = rows.groupBy("file").agg(
        F.sum("records").alias("rows_read"), F.sum(F.when(~dated, F.col("records"))).alias("bad_dates"),
        F.count("date").alias("days"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(dated & F.col("sales").isNull()).alias("null_sales"),
        F.count_if(dated & F.col("sell_price").isNull()).alias("null_prices"))
    gaps = F.date_diff("last_date", "first_date") + 1 - F.col("days")

    def number(value) -> Column:
        return F.coalesce(value, F.lit(0)).cast("bigint")

    return ledger.select("file").join(found, "file", "left").select(
        "file", *[number(c).alias(c) for c in ("rows_read", "bad_dates", "days")], "first_date",
        "last_date", number(gaps).alias("missing_days"),
        *[number(c).alias(c) for c in ("null_sales", "null_prices")])


def load_export_files(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Load what has landed since the last time and report on every file held."""
    load_exports(spark, landing, table)
    return export_report(spark, table)


# --- published predictions -----------------------------------------------------------

_PREDICTIONS = "id string, date date, pred double, run string"
_SCORED = "run string, id string, date date, error double, pass int"


def score_new_predictions(spark: SparkSession, predictions: str, actuals: DataFrame,
                          record: str) -> None:
    """Score the predictions that have an actual by now and weren't scored before.

    ``predictions`` holds the files of :func:`tidecast.sinks.writers.write_run_predictions`,
    ``actuals`` has ``id, date, sales``. Errors are appended to the table at ``record``, each
    with the number of its pass. Days without new actuals are ruled out before files are read
    in full: both tables are cut to the dates that ``actuals`` covers.
    """
    spark.createDataFrame([], _SCORED).write.mode("append").parquet(record)    # the first time
    known = actuals.where("sales is not null").select("id", "date", "sales")
    first, last = known.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return
    covered = F.col("date").between(F.lit(first), F.lit(last))
    scored = spark.read.schema(_SCORED).parquet(record)
    number = (scored.agg(F.max("pass")).first()[0] or 0) + 1
    new = (read_run_predictions(spark, predictions).where(covered)
           .join(scored.where(covered), ["run", "id", "date"], "left_anti")
           .join(known, ["id", "date"]))
    new.select("run", "id", "date", (F.col("sales") - F.col("pred")).alias("error"),
               F.lit(number).alias("pass")).write.mode("append").parquet(record)


def read_run_predictions(spark: SparkSession, path: str) -> DataFrame:
    """``id, date, pred, run`` of all published prediction files."""
    return spark.read.schema(_PREDICTIONS).option("header", True).csv(path)


def prediction_scores(spark: SparkSession, predictions: str, record: str) -> DataFrame:
    """Per run and series how many predictions were scored, when, and their errors.

    ``scored_first`` counts those of the first pass, ``scored_later`` those of all others.
    """
    error = F.col("error")
    scored = spark.read.schema(_SCORED).parquet(record).groupBy("run", "id").agg(
        F.count_if(F.col("pass") == 1).alias("scored_first"),
        F.count_if(F.col("pass") > 1).alias("scored_later"),
        M.mae(error, F.lit(0.0)).alias("MAE"), M.rmse(error, F.lit(0.0)).alias("RMSE"))
    total = read_run_predictions(spark, predictions).groupBy("run", "id").agg(
        F.count(F.lit(1)).alias("predictions"))
    counted = total.join(scored, ["run", "id"], "left").na.fill(0, ["scored_first", "scored_later"])
    return counted.select("run", "id", "predictions", "scored_first", "scored_later", (
        F.col("predictions") - F.col("scored_first") - F.col("scored_later")).alias("unscored"),
        "MAE", "RMSE")


def score_published_forecasts(spark: SparkSession, predictions: str, arrivals: list[DataFrame],
                              out_dir: str) -> DataFrame:
    """Score prediction files after each arrival of actual sales, and write the report."""
    record = os.path.join(out_dir, "scored")
    for actuals in arrivals:
        score_new_predictions(spark, predictions, actuals, record)
    result = prediction_scores(spark, predictions, record)
    writers.write_ranking(result, os.path.join(out_dir, "scores"), ["run", "id"])
    return result
