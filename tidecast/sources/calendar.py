"""The calendar dimension: one row per day label, names matched case-insensitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidecast.sources.tables import csv_header

CORE_COLUMNS = ("d", "date", "wm_yr_wk", "year", "month")
OPTIONAL_COLUMNS = ("event_name_1", "snap_ca", "snap_tx", "snap_wi")

# Benefit-day column of each state that has one.
SNAP_STATES = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed calendar file; columns are known by name, whatever their order or case."""
    def kind(name: str) -> T.DataType:
        if name == "date":
            return T.DateType()
        whole = name in ("wm_yr_wk", "wday", "month", "year") or name.startswith("snap_")
        return T.IntegerType() if whole else T.StringType()

    schema = T.StructType([T.StructField(n, kind(n.lower())) for n in csv_header(spark, path)])
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)


def lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def normalize_calendar(calendar: DataFrame) -> DataFrame:
    """Lower-cased names; the core columns plus whichever optional ones are present."""
    cal = lower_names(calendar)
    missing = [c for c in CORE_COLUMNS if c not in cal.columns]
    if missing:
        raise ValueError(f"calendar lacks columns {missing}")
    keep = list(CORE_COLUMNS) + [c for c in OPTIONAL_COLUMNS if c in cal.columns]
    return cal.select(*keep)
