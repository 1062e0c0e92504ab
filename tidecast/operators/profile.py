"""Column profiles of input tables and per-series sales quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.sqltext import quote_name as _quote, quote_text as _text


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, Spark type, table row count, non-null count.

    All counts come from one aggregation pass; expressions are handed over as SQL
    text so that tables with a thousand columns plan quickly.
    """
    fields = df.schema.fields
    counts = df.selectExpr("count(1) AS _rows",
                           *[f"count({_quote(f.name)}) AS _nn{i}" for i, f in enumerate(fields)])
    rows = ", ".join(
        f"struct({_text(f.name)} AS column_name, {i + 1} AS position, "
        f"{_text(f.dataType.simpleString())} AS data_type, _nn{i} AS non_null)"
        for i, f in enumerate(fields))
    return counts.selectExpr(f"{_text(table_name)} AS table_name", "_rows AS rows",
                             f"inline(array({rows}))").select(
        "table_name", "column_name", F.col("position").cast("int"), "data_type", "rows",
        "non_null")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, n) for n, df in tables.items()])


def preview(df: DataFrame, rows: int = 3, columns: int = 10) -> str:
    """A short text preview: the first ``rows`` rows of the first ``columns`` columns."""
    head = df.select(*df.columns[:columns]).limit(rows).collect()
    lines = [", ".join(df.columns[:columns])]
    lines += [", ".join("" if v is None else str(v) for v in r) for r in head]
    return "\n".join(lines)


def sales_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 (values of the series) and exact max per series."""
    rows = panel.where(F.col("date").isNotNull() & F.col("sales").isNotNull())
    return (rows.groupBy("id")
            .agg(F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("q"),
                 F.max("sales").alias("max_sales"))
            .select("id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_sales"))
