"""Jobs that must keep every row and record: streams in any order, replays, training batches."""

from __future__ import annotations

import dataclasses
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_jobs import _land, _stage_feed
from tidecast.models.linear import fit_ols
from tidecast.operators import reshape
from tidecast.plans import backtests, panel, pos
from tidecast.sources.price_export import finite_double, whole_number
from tidecast.streaming import pos_stream


def _landed(spark, data_root: str, folder: str) -> None:
    """The feed in files by time of arrival, of which the newest lands first."""
    for k, (path, rows) in enumerate(reversed(_stage_feed(spark, data_root, folder))):
        _land(path, rows)
        os.utime(path, (1_000_000_000 + k * 100,) * 2)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_streams_count_late_files_and_repair_a_broken_table(spark, data_root, scratch_dir):
    landing = scratch_dir + "/landing"
    _landed(spark, data_root, landing)
    table, state = scratch_dir + "/table", scratch_dir + "/state"
    raw = pos_stream.read_feed_stream(spark, landing, "pos_sales*.parquet", 1)
    pos_stream.run_panel_upsert(raw, table, state)
    lines = pos.load_lines(spark, f"{data_root}/odd")
    expected = _rows(lines.groupBy("store_id", "item_id", "date").agg(
        F.sum("sales"), F.count("line_id")))
    columns = ["store_id", "item_id", "date", "units", "lines"]
    assert _rows(spark.read.parquet(table).select(columns)) == expected
    # As after a crash that removed a month: the last batch, which holds the oldest lines,
    # was never committed.
    year = min(d for d in os.listdir(table) if d.startswith("year="))
    month = min((d for d in os.listdir(f"{table}/{year}") if d.startswith("month=")),
                key=lambda d: int(d[6:]))
    shutil.rmtree(f"{table}/{year}/{month}")
    commits = state + "/progress/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    pos_stream.run_panel_upsert(raw, table, state)
    assert _rows(spark.read.parquet(table).select(columns)) == expected


@pytest.mark.parametrize("price", [1.0, 3.47, 12.99])
def test_least_squares_rejects_singular_designs(spark, price):
    draw = np.random.default_rng(1)
    x, z = draw.normal(50, 9, 200), draw.normal(3, 1, 200)
    y = 4 + 2 * x - z + draw.normal(0, 1, 200)
    rows = [("constant", float(a), price, float(c)) for a, c in zip(x, y)]
    rows += [("double", float(a), float(a), float(c)) for a, c in zip(x, y)]
    rows += [("full", float(a), float(b), float(c)) for a, b, c in zip(x, z, y)]
    fits = fit_ols(spark.createDataFrame(rows, "file string, a double, b double, y double"),
                   ["file"], ["a", "b"], "y").collect()
    assert [r["file"] for r in fits] == ["full"]
    exact = np.linalg.lstsq(np.column_stack([np.ones(200), x, z]), y, rcond=None)[0]
    assert np.allclose(fits[0]["coef"], exact)


def test_numbers_at_the_extremes(spark):
    cells = ["9223372036854775807", "9223372036854775808", "-12", "1e999", "-1e999", "1.5e3"]
    found = spark.createDataFrame([(c,) for c in cells], "c string").select(
        whole_number(F.col("c")), finite_double(F.col("c"))).collect()
    assert [r[0] for r in found] == [2**63 - 1, None, -12, None, None, None]
    assert [r[1] for r in found[3:]] == [None, None, 1500.0]


def test_curation_from_csv_and_panel_from_the_curated_dataset(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    csv, out = scratch_dir + "/wide.csv", scratch_dir + "/curated"
    panel.load_wide(spark, tables).toPandas().convert_dtypes().to_csv(csv, index=False)
    panel.curate_sales(spark, tables, wide_csv=csv, path=out)
    expected = reshape.dated(panel.load_panel(spark, tables))
    columns = ["id", "d", "sales", "date", "year", "month"]
    found = panel.load_curated(spark, out).select(columns)
    assert found.exceptAll(expected.select(columns)).isEmpty()
    assert found.count() == expected.count()


@pytest.mark.parametrize(("scale", "expected"), [
    ("sf0.001", (45.894955, 57.038849, 57.350188)),
    ("sf0.01", (143.478623, 200.616040, 212.941202))])
def test_known_results_of_the_shipments_backtest(spark, data_root, scale, expected):
    means = (backtests.shipments_daily_backtest(spark, f"{data_root}/{scale}")
             .groupBy("model").agg(F.avg("RMSE").alias("rmse")).collect())
    found = {r["model"]: r["rmse"] for r in means}
    names = ("moving_avg_7", "seasonal_naive_7", "naive")
    assert [found[n] for n in names] == pytest.approx(expected, abs=1e-6)
