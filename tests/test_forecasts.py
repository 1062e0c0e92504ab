"""Forecast jobs: laws that hold whatever the forecasts are, and plain versions of the rest."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.operators import choice
from tidecast.operators.smoothing import RATES, smoothing_forecast
from tidecast.plans import forecasts
from tidecast.plans.panel import load_panel
from tidecast.session import cut_lineage
from tidecast.sinks import writers

DAY = dt.date(2024, 1, 1)     # a Monday


def series(spark, values: dict[str, list]):
    """Made-up daily series from 2024-01-01 on."""
    return spark.createDataFrame(
        [(name, DAY + dt.timedelta(days=i), v) for name, own in values.items()
         for i, v in enumerate(own)], "id string, date date, sales bigint")


def plain_smoothing(values: list, horizon: int) -> tuple | None:
    """The best pair of rates and its forecasts, by a plain loop."""
    train = [(v, i % 7) for i, v in enumerate(values[:-horizon]) if v is not None]
    best = None
    for alpha in RATES:
        for gamma in RATES:
            if not train:
                return None
            level, season, loss = float(train[0][0]), [0.0] * 7, 0.0
            for value, day in train[1:]:
                error = value - (level + season[day])
                level, loss = level + alpha * error, loss + error * error
                season[day] += gamma * error
            if best is None or loss < best[0]:
                days = range(max(0, len(values) - horizon), len(values))
                best = loss, alpha, gamma, [level + season[i % 7] for i in days]
    return best[1:]


def test_smoothing_equals_a_plain_loop(spark):
    draw = np.random.default_rng(1)
    values = {f"s{i}": draw.poisson(5 + 3 * (np.arange(80) % 7 > 4)).tolist() for i in range(5)}
    values["gaps"] = [None if i % 5 == 0 else i % 9 for i in range(70)]
    values |= {"same": [4] * 60, "short": [1] * 28, "one": [None, 7] + [None] * 28, "none": [None] * 60}
    found = smoothing_forecast(series(spark, values)).toPandas().sort_values("date")
    assert set(found["id"]) == set(values) - {"short", "none"}
    for name, rows in found.groupby("id"):
        alpha, gamma, pred = plain_smoothing(values[name], 28)
        assert set(zip(rows["alpha"], rows["gamma"])) == {(alpha, gamma)}
        assert rows["pred"].tolist() == pytest.approx(pred, rel=1e-12)
    assert set(found[found["id"] == "same"]["pred"]) == {4.0}


def test_choice_prefers_the_least_error_then_the_simpler_model(spark):
    week = [0, 1, 2, 3, 4, 5, 6]
    values = {"weekly": week * 20, "same": [3] * 140, "short": [2, 5, 9], "long": [1] * 30}
    found = {r["id"]: (r["model"], r["score"]) for r in
             choice.choose_baselines(series(spark, values)).collect()}
    assert found == {"weekly": ("seasonal_naive_7", 0.0), "same": ("naive", 0.0),
                     "short": ("naive", None), "long": ("naive", 0.0)}


@pytest.fixture(scope="module")
def sales(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def published(spark, sales):
    return forecasts.publish_panel(spark, sales)


def test_saved_choices_forecast_alike(spark, sales, published, scratch_dir_module):
    first = forecasts.batch_forecast(spark, sales, published, scratch_dir_module)
    again = forecasts.forecast_from_choices(spark, published, scratch_dir_module + "/choices")
    report = spark.read.csv(scratch_dir_module + "/forecasts", header=True, schema=first.schema)
    assert first.count() == report.count() == 28 * first.select("id").distinct().count()
    assert sorted(first.collect()) == sorted(again.collect())


def test_saved_models_ignore_later_sales_and_beat_the_weekly_repeat(spark, sales, published):
    panel = load_panel(spark, sales).where("date is not null")
    last = panel.agg(F.max("date")).first()[0]
    origin = last - dt.timedelta(days=28)
    new = F.when(F.col("date") > F.lit(origin), F.col("sales") * 3 + 50).otherwise(F.col("sales"))
    changed = published + "-changed"
    writers.write_curated(panel.withColumn("sales", new), changed)

    def by_day(path: str):
        rows = cut_lineage(forecasts.forecast_saved_models(spark, sales, path))
        assert rows.count() == 56 * panel.select("id").distinct().count()
        return rows.where(F.col("origin") == F.lit(origin)).toPandas().set_index(["id", "step"]).sort_index()

    before, after = by_day(published), by_day(changed)
    assert np.allclose(before["pred"], after["pred"], rtol=1e-9)
    assert np.isfinite(before["pred"]).all()
    known = panel.where((F.col("date") <= F.lit(origin)) & F.col("sales").isNotNull())
    week = {name: rows.sort_values("date")["sales"].tolist()[-7:]
            for name, rows in known.toPandas().groupby("id")}
    repeat = np.array([week[name][(step - 1) % 7] for name, step in before.index], float)
    actual = before["actual"].to_numpy(float)
    assert np.nanmean((actual - before["pred"]) ** 2) < np.nanmean((actual - repeat) ** 2)


@pytest.fixture(scope="module")
def scratch_dir_module(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forecasts") / "run")
