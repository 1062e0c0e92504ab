"""The raw point-of-sale feed: explicit schema, validation and quarantine.

A line is valid when its date text, with surrounding white space removed, is a real
calendar date written ``YYYY-MM-DD`` and its quantity is present. Lines are delivered
at least once: a re-sent line repeats its ``line_id`` with identical values, so every
consumer keeps one row per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("sales", T.LongType()),
    T.StructField("till_no", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

VALID_COLUMNS = ("line_id", "date", "store_id", "item_id", "sales", "till_no", "recorded_at")


def read_pos_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed with its explicit schema (no inference)."""
    return spark.read.schema(POS_SCHEMA).parquet(path)


# White space removed around date text: space, tab, line feed, carriage return, form
# feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strict_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text, trimmed of white space, as a date; NULL unless a real date.

    The date is built from its digits (``try_make_timestamp`` rejects days that do
    not exist) rather than parsed with a formatter, which is cheaper per row.
    """
    t = F.trim(text, F.lit(WHITE_SPACE))
    digits = [F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)]
    ts = F.try_make_timestamp(*[d.cast("int") for d in digits], F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(ts))


def clean_key(c: Column) -> Column:
    """Identifier trimmed and upper-cased."""
    return F.upper(F.trim(c))


def tag_lines(raw: DataFrame) -> DataFrame:
    """Raw lines plus ``sale_date`` (parsed) and ``reason`` (NULL for valid lines)."""
    sale_date = strict_iso_date(F.col("date"))
    return raw.withColumn("sale_date", sale_date).withColumn(
        "reason",
        F.when(F.col("sale_date").isNull(), F.lit("bad_date"))
        .when(F.col("sales").isNull(), F.lit("null_sales")),
    )


def tagged_lines(raw: DataFrame) -> DataFrame:
    """One row per ``line_id``: raw values, parsed date and reason (NULL when valid)."""
    # Copies are equal in every column, so whole rows can be hashed; no sort is needed.
    return tag_lines(raw.distinct())


def typed_valid(tagged: DataFrame) -> DataFrame:
    """Valid rows of ``tagged_lines`` in their typed form."""
    return tagged.where(F.col("reason").isNull()).select(
        "line_id",
        F.col("sale_date").alias("date"),
        clean_key(F.col("store_id")).alias("store_id"),
        clean_key(F.col("item_id")).alias("item_id"),
        "sales", "till_no", "recorded_at",
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Typed valid lines, one per ``line_id``, identifiers trimmed and upper-cased.

    Copies share a ``line_id`` and all values, so deduplicating on the key alone is
    exact; Catalyst prunes the columns a consumer does not read before the shuffle.
    """
    tagged = tag_lines(raw).where(F.col("reason").isNull())
    return tagged.select(
        "line_id",
        F.col("sale_date").alias("date"),
        clean_key(F.col("store_id")).alias("store_id"),
        clean_key(F.col("item_id")).alias("item_id"),
        "sales", "till_no", "recorded_at",
    ).dropDuplicates(["line_id"])


def daily_units(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``sales`` per sale date (and optional keys) over valid lines."""
    return lines.groupBy(*keys, "date").agg(F.sum("sales").alias("sales"))


def with_usual_size(lines: DataFrame) -> DataFrame:
    """Valid lines plus ``usual_size``, the median size of their item's lines.

    A size is the quantity without its sign; of two middle ones the smaller counts, and at
    least 1. Sizes are counted before they are shuffled, so a busy item is no larger a group
    than it has different sizes. One row per item comes back.
    """
    usual = lines.groupBy("item_id").agg(F.greatest(F.lit(1), F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(sales))").cast("bigint")).alias("usual_size"))
    return lines.join(usual, "item_id")
