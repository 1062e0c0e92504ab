"""A headed sales CSV: a date column, key columns and a numeric target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_sales_csv(spark: SparkSession, path: str, date_col: str = "date",
                   target_col: str = "sales") -> DataFrame:
    """Read a headed CSV as text, then parse the date and the target strictly.

    A missing date or target column is an error; so is a value that does not parse
    (Spark's ANSI casts raise), because a silently dropped day would shift every
    positional feature after it.
    """
    header = spark.read.text(path).limit(1).first()
    if header is None:
        raise ValueError(f"empty sales file: {path}")
    names = [n.strip().strip('"') for n in header[0].split(",")]
    for needed in (date_col, target_col):
        if needed not in names:
            raise ValueError(f"sales file {path} has no column {needed!r}: {names}")
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.csv(path, header=True, schema=schema, enforceSchema=False)
    return raw.withColumn(date_col, F.to_date(F.trim(F.col(date_col)), "yyyy-MM-dd")) \
              .withColumn(target_col, F.trim(F.col(target_col)).cast("double"))
