"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (any Hadoop URI works)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names in the first line of a headed CSV file."""
    header = spark.read.text(path).limit(1).first()
    if header is None:
        raise ValueError(f"empty file: {path}")
    return [name.strip().strip('"') for name in header[0].split(",")]
