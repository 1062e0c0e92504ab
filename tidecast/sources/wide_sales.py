"""The wide sales file: six key columns, then one ``d_<n>`` column of units per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.sources.tables import csv_header
from tidecast.spec import PANEL_KEYS

DAY_PREFIX = "d_"
DAYS_PER_TASK = 250_000      # so many days of all series together that one task unpivots


def day_columns(columns, prefix: str = DAY_PREFIX) -> list[str]:
    return [c for c in columns if c.startswith(prefix)]


def wide_schema(names: list[str], prefix: str = DAY_PREFIX) -> T.StructType:
    """Keys and other text columns as strings, day columns as bigint, in header order."""
    return T.StructType([
        T.StructField(n, T.LongType() if n.startswith(prefix) else T.StringType())
        for n in names
    ])


def read_wide_csv(spark: SparkSession, path: str, prefix: str = DAY_PREFIX) -> DataFrame:
    """Read a headed wide CSV with a schema built from its header line (no inference)."""
    schema = wide_schema(csv_header(spark, path), prefix)
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)


def read_wide_parquet(spark: SparkSession, path: str, prefix: str = DAY_PREFIX) -> DataFrame:
    """Read wide Parquet with the same header-derived schema as the CSV reader."""
    names = spark.read.parquet(path).columns
    return spark.read.schema(wide_schema(names, prefix)).parquet(path)


def spread_series(wide: DataFrame, key: str = "id", prefix: str = DAY_PREFIX) -> DataFrame:
    """The wide rows dealt out by series, so that each part holds a bounded number of days.

    A wide row takes little room until it is unpivoted to a thousand rows. Left to itself, Spark
    sizes the parts by the wide rows, and one task gets many millions of days to sort. Small
    files are left as they are.
    """
    parts = -(-wide.count() * len(day_columns(wide.columns, prefix)) // DAYS_PER_TASK)
    return wide.repartition(parts, key) if parts > 1 else wide


def distinct_series_rows(wide: DataFrame, key: str = "id") -> DataFrame:
    """One row per series: repeated rows of the wide file are exact copies of one id.

    Numbering the rows of each id keeps the wide row intact instead of aggregating a
    thousand columns, and leaves the rows hash-partitioned by id, which the
    per-series windows downstream reuse without another shuffle.
    """
    w = Window.partitionBy(key).orderBy(key)
    return (wide.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def key_columns(wide: DataFrame) -> list[str]:
    present = {c.lower(): c for c in wide.columns}
    return [present[k] for k in PANEL_KEYS if k in present]
