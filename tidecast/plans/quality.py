"""Data-quality jobs: table profiles and per-series sales quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import profile
from tidecast.plans.panel import load_panel
from tidecast.sources.tables import read_table

PROFILED = ("sales_wide", "calendar_days", "sell_prices", "pos_sales", "price_export",
            "tracked_runs")


def profile_tables(spark: SparkSession, data_dir: str, tables=PROFILED,
                   show_preview: bool = True) -> DataFrame:
    """One row per (table, column) with type, position, rows and non-null count."""
    frames = {t: read_table(spark, data_dir, t) for t in tables}
    if show_preview:
        for name, df in frames.items():
            print(f"-- {name}\n{profile.preview(df)}")
    return profile.profile_tables(frames)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sales_quantiles(load_panel(spark, data_dir))
