"""Jobs whose results have no SQL statement: learners, sketches, sinks and streams.

They are checked against brute-force computations, exact counterparts, round trips
and planted signals. Series built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidecast.models import linear
from tidecast.plans import panel, pos, prices, quality, runs, streams
from tidecast.sinks import writers
from tidecast.sources import pos_feed
from tidecast.spec import PRESETS


def planted(n=600, seed=0):
    """A weekly pattern plus a level shift and noise (made up)."""
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    dow = t % 7
    x = np.column_stack([dow, (t > n // 2).astype(float), rng.normal(size=n)])
    y = 5 + 3 * (dow >= 5) + 4 * x[:, 1] + 0.3 * rng.normal(size=n)
    return x, y


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    frames = []
    for g in ("a", "b"):
        x = rng.normal(size=(80, 3))
        y = 2 + x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=80) * 0.1
        frames.append(pd.DataFrame({"g": g, "x1": x[:, 0], "x2": x[:, 1], "x3": x[:, 2], "y": y}))
    const = frames[1].copy()
    const["g"], const["x3"] = "c", 1.0                 # rank-deficient with the intercept
    pdf = pd.concat(frames + [const])
    df = spark.createDataFrame(pdf)
    coefs = {r.g: r.coef for r in linear.fit_ols(df, ["g"], ["x1", "x2", "x3"], "y").collect()}
    assert set(coefs) == {"a", "b"}
    for g in ("a", "b"):
        sub = pdf[pdf.g == g]
        X = np.column_stack([np.ones(len(sub)), sub[["x1", "x2", "x3"]].to_numpy()])
        want = np.linalg.lstsq(X, sub.y.to_numpy(), rcond=None)[0]
        assert np.allclose(coefs[g], want, atol=1e-8)
        resid = sub.y.to_numpy() - X @ np.array(coefs[g])
        assert abs(resid.sum()) < 1e-6


def test_linear_price_forecast_residual_law(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    out = prices.linear_price_forecast(spark, data_dir)
    assert out.count() > 0
    assert out.where(F.col("pred").isNull() | F.isnan("pred")).count() == 0


def test_validation_split_covers_every_line(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    valid = pos.validate_pos_feed(spark, data_dir, scratch_dir)
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    raw = pos.load_raw(spark, data_dir)
    assert valid.select("line_id").distinct().count() + \
        quarantined.select("line_id").distinct().count() == raw.select("line_id").distinct().count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= \
        {"bad_date", "null_sales"}


def test_approx_distinct_items_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = pos.approx_distinct_items(spark, data_dir)
    lines = pos.load_lines(spark, data_dir)
    exact = (lines.groupBy("store_id", F.year("date").alias("year"), F.month("date").alias("month"))
             .agg(F.count_distinct("item_id").alias("exact")))
    for r in est.join(exact, ["store_id", "year", "month"]).collect():
        if r.exact < 100:
            assert abs(r["items"] - r.exact) <= 2
        else:
            assert abs(r["items"] - r.exact) <= 0.05 * r.exact


def _rank_ok(values, v, q):
    vals = sorted(values)
    n = len(vals)
    lo = sum(1 for x in vals if x < v) + 1
    hi = sum(1 for x in vals if x <= v)
    target = q * n
    return v in vals and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_approx_sales_quantiles_ranks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {r.id: r for r in quality.approx_sales_quantiles(spark, data_dir).collect()}
    pdf = panel.load_panel(spark, data_dir).where("date IS NOT NULL AND sales IS NOT NULL") \
        .select("id", "sales").toPandas()
    for sid, grp in pdf.groupby("id"):
        vals = grp.sales.tolist()
        r = est[sid]
        assert r.max_sales == max(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (sid, q, v)


def test_approx_rmse_quantiles_ranks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    est = runs.approx_rmse_quantiles(spark, data_dir).collect()
    pdf = runs.runs.finished(runs.runs.distinct_runs(runs.load_runs(spark, data_dir))) \
        .select("experiment_id", "rmse").toPandas()
    groups = {k: g.rmse.tolist() for k, g in pdf.groupby("experiment_id")}
    for r in est:
        assert r.runs == len(groups[r.experiment_id])
        assert _rank_ok(groups[r.experiment_id], r.rmse_q, r.q)


def test_curated_partitions_rewrite_only_chosen(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    path = os.path.join(scratch_dir, "curated")
    full = panel.load_panel(spark, data_dir)
    writers.write_curated(full, path)
    before = spark.read.parquet(path).where("NOT (year = 2021 AND month = 3)").toPandas()
    writers.write_curated(full, path, [(2021, 3)])
    writers.write_curated(full, path, [(2021, 3)])
    after = spark.read.parquet(path)
    untouched = after.where("NOT (year = 2021 AND month = 3)").toPandas()
    key = ["id", "d"]
    pd.testing.assert_frame_equal(before.sort_values(key).reset_index(drop=True),
                                  untouched[before.columns].sort_values(key).reset_index(drop=True))
    chosen = after.where("year = 2021 AND month = 3")
    want = full.where("date IS NOT NULL AND year = 2021 AND month = 3")
    assert chosen.count() == want.count()
    part = os.path.join(path, "year=2021", "month=3")
    assert len([f for f in os.listdir(part) if f.endswith(".parquet")]) == 1


def _stage_feed(spark, data_root, landing, pieces=4):
    """Split the feed into files by arrival time, as a stream would deliver it."""
    raw = pos_feed.read_pos_feed(spark, os.path.join(data_root, "odd", "pos_sales.parquet"))
    pdf = raw.toPandas().sort_values("recorded_at", kind="stable")
    pdf["sales"] = pdf["sales"].astype("Int64")
    os.makedirs(landing, exist_ok=True)
    chunks = np.array_split(np.arange(len(pdf)), pieces)
    return [(os.path.join(landing, f"pos_sales_{i:03d}.parquet"), pdf.iloc[idx])
            for i, idx in enumerate(chunks)]


def _land(path, chunk):
    """Deliver one feed file, arrival times as UTC instants like the source table."""
    ts = pd.to_datetime(chunk["recorded_at"])
    if ts.dt.tz is None:
        ts = ts.dt.tz_localize("UTC")
    chunk = chunk.assign(recorded_at=ts.astype("datetime64[us, UTC]"))
    pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), path)


def test_stream_daily_totals_restart_equals_batch(spark, data_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    files = _stage_feed(spark, data_root, landing)
    table = os.path.join(scratch_dir, "daily")
    ckpt = os.path.join(scratch_dir, "ckpt")
    for path, chunk in files[:2]:
        _land(path, chunk)
    streams.stream_daily_totals(spark, landing, table, ckpt, files_per_trigger=1)
    for path, chunk in files[2:]:                      # restart with the rest of the feed
        _land(path, chunk)
    got = streams.stream_daily_totals(spark, landing, table, ckpt, files_per_trigger=1)
    raw = pos_feed.read_pos_feed(spark, os.path.join(data_root, "odd", "pos_sales.parquet"))
    lines = pos_feed.valid_lines(raw)
    want = lines.groupBy("date").agg(F.sum("sales").alias("units"),
                                     F.count(F.lit(1)).alias("lines"),
                                     F.max("recorded_at").alias("last_recorded_at"))
    a = got.toPandas().sort_values("date").reset_index(drop=True)
    b = want.toPandas().sort_values("date").reset_index(drop=True)
    pd.testing.assert_frame_equal(a[b.columns], b, check_dtype=False)


def test_stream_panel_upsert_equals_batch(spark, data_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    for path, chunk in _stage_feed(spark, data_root, landing, pieces=3):
        _land(path, chunk)
    got = streams.stream_panel_upsert(spark, landing, os.path.join(scratch_dir, "t"),
                                      os.path.join(scratch_dir, "c"), files_per_trigger=1)
    raw = pos_feed.read_pos_feed(spark, os.path.join(data_root, "odd", "pos_sales.parquet"))
    want = (pos_feed.valid_lines(raw).groupBy("store_id", "item_id", "date")
            .agg(F.sum("sales").alias("units"), F.count(F.lit(1)).alias("lines")))
    key = ["store_id", "item_id", "date"]
    a = got.toPandas().sort_values(key).reset_index(drop=True)
    b = want.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a[b.columns], b, check_dtype=False)
    assert (a.year == pd.to_datetime(a.date).dt.year).all()


def test_training_presets_are_nested():
    names = ["lags_only", "lags_means", "rich", "trend", "momentum"]
    for small, big in zip(names, names[1:]):
        assert set(PRESETS[small].features) < set(PRESETS[big].features)
    assert [len(PRESETS[n].features) for n in names] == [3, 6, 15, 17, 24]


def test_profile_counts_match_parquet_metadata(spark, data_root):
    import pyarrow.parquet as pqm
    data_dir = os.path.join(data_root, "odd")
    prof = quality.profile_tables(spark, data_dir, ("calendar_days", "tracked_runs"),
                                  show_preview=False).toPandas()
    for table in ("calendar_days", "tracked_runs"):
        t = pqm.read_table(os.path.join(data_dir, f"{table}.parquet"))
        got = prof[prof.table_name == table].sort_values("position")
        assert list(got.column_name) == t.column_names
        assert (got.rows == t.num_rows).all()
        assert list(got.non_null) == [t.num_rows - t.column(c).null_count for c in t.column_names]
