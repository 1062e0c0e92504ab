"""The text price export: daily sales, upstream lag/rolling values and shelf price.

Each export file holds one series as headerless text. Null markers (``\\N``, empty
text, ``n/a``, ``NaN``, ``-``) and any cell that does not parse become NULL; NaN and
infinities never leave the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.sources.pos_feed import strict_iso_date

EXPORT_FIELDS = ("date", "sales", "lag_7", "roll_7", "sell_price")

# All-text schema of one export file, in column order.
EXPORT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in EXPORT_FIELDS])
# The same with the source file name first, as the collected export table stores it.
TABLE_SCHEMA = T.StructType([T.StructField("file", T.StringType())] + list(EXPORT_SCHEMA))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless (optionally gzip) CSV export files, all text, with their file name."""
    raw = spark.read.csv(path, schema=EXPORT_SCHEMA, header=False)
    return raw.select(F.input_file_name().alias("file"), *EXPORT_FIELDS)


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """The collected export as a table of text columns ``file, date, ...``."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def whole_number(text: Column) -> Column:
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def finite_double(text: Column) -> Column:
    """Decimal text as a double; markers, junk, NaN and infinities become NULL."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    number = F.when(ok, t.cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def typed_rows(raw: DataFrame) -> DataFrame:
    """Typed columns per raw row; rows keep NULL dates (see ``parse_export``)."""
    return raw.select(
        "file",
        strict_iso_date(F.col("date")).alias("date"),
        whole_number(F.col("sales")).alias("sales"),
        finite_double(F.col("lag_7")).alias("lag_7"),
        finite_double(F.col("roll_7")).alias("roll_7"),
        finite_double(F.col("sell_price")).alias("sell_price"),
    )


def parse_export(raw: DataFrame) -> DataFrame:
    """One row per (file, date): rows with an unusable date are dropped and copies of a
    day are merged column by column, keeping the value that is present."""
    return merged_days(raw).where(F.col("date").isNotNull()).drop("records")


def merged_days(raw: DataFrame) -> DataFrame:
    """Typed rows merged by file and date, with the number of ``records`` of each.

    Records without a usable date make one row with a null date.
    """
    return typed_rows(raw).groupBy("file", "date").agg(
        *[F.max(c).alias(c) for c in ("sales", "lag_7", "roll_7", "sell_price")],
        F.count(F.lit(1)).alias("records"))


def dropped_date_rows(raw: DataFrame) -> DataFrame:
    """Per file: raw rows dropped because their date is unusable."""
    typed = typed_rows(raw)
    return typed.groupBy("file").agg(F.count_if(F.col("date").isNull()).alias("dropped_rows"))
