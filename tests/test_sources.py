"""Readers checked by exact round trips through the formats they accept."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidecast.plans import panel
from tidecast.sources import price_export, sales_csv, wide_sales


def sorted_rows(df, key):
    return sorted(df.collect(), key=lambda r: tuple("" if r[k] is None else str(r[k]) for k in key))


def test_wide_csv_round_trip(spark, data_root, scratch_dir):
    wide = panel.load_wide(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch_dir, "wide_csv")
    wide.coalesce(1).write.option("header", True).csv(path)
    back = wide_sales.read_wide_csv(spark, path)
    assert back.schema == wide.schema
    key = ["id"] + wide.columns[6:9]
    assert sorted_rows(back, key) == sorted_rows(wide, key)


def test_export_files_round_trip(spark, data_root, scratch_dir):
    table = price_export.read_export_table(
        spark, os.path.join(data_root, "odd", "price_export.parquet"))
    path = os.path.join(scratch_dir, "export")
    (table.drop("file").coalesce(1).write.option("header", False)
     .option("compression", "gzip").csv(path))
    files = price_export.read_export_files(spark, path)
    assert [f for f in os.listdir(path) if f.endswith(".gz")]
    assert files.select("file").distinct().count() == 1
    a = price_export.parse_export(files).drop("file")
    b = price_export.parse_export(table.withColumn("file", F.lit("x"))).drop("file")
    assert sorted_rows(a, ["date"]) == sorted_rows(b, ["date"])


def test_export_parser_nulls_markers_and_bad_values(spark):
    # Made-up export rows with every kind of dirty cell.
    rows = [("f", "2022-01-03", "4", "\\N", "n/a", "2.50"),
            ("f", "2022-01-03", "4", "1.0", "NaN", "-"),
            ("f", "2022-02-29", "1", "1", "1", "1"),
            ("f", "31/12/2021", "1", "1", "1", "1"),
            ("f", " 2022-01-04 ", "x", "", "1e1", "inf")]
    raw = spark.createDataFrame(rows, price_export.TABLE_SCHEMA)
    out = {r.date.isoformat(): r for r in price_export.parse_export(raw).collect()}
    assert set(out) == {"2022-01-03", "2022-01-04"}
    merged = out["2022-01-03"]
    assert (merged.sales, merged.lag_7, merged.roll_7, merged.sell_price) == (4, 1.0, None, 2.5)
    odd = out["2022-01-04"]
    assert (odd.sales, odd.lag_7, odd.roll_7, odd.sell_price) == (None, None, 10.0, None)
    dropped = price_export.dropped_date_rows(raw).first()
    assert dropped.dropped_rows == 2


def test_sales_csv_is_strict(spark, scratch_dir):
    # Made-up sales files: a clean one, one without a date column, one with a bad date.
    good = os.path.join(scratch_dir, "good.csv")
    with open(good, "w") as fh:
        fh.write("date,store_id,item_id,sales\n2021-01-02,S1,I1,3\n2021-01-01,S1,I1,2\n")
    df = sales_csv.load_sales_csv(spark, good)
    assert [(r.date.isoformat(), r.sales) for r in df.orderBy("date").collect()] == \
        [("2021-01-01", 2.0), ("2021-01-02", 3.0)]
    no_date = os.path.join(scratch_dir, "no_date.csv")
    with open(no_date, "w") as fh:
        fh.write("id,sales\n1,3\n")
    with pytest.raises(ValueError):
        sales_csv.load_sales_csv(spark, no_date)
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("date,sales\nnot-a-date,3\n")
    with pytest.raises(Exception):
        sales_csv.load_sales_csv(spark, bad).collect()
