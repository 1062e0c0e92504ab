"""Physical plans: shuffles where intended, none elsewhere, no Python in SQL-like jobs."""

from __future__ import annotations

import os

import pytest

from tidecast.plans import panel, pos


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line
               or "Exchange SinglePartition" in line)


@pytest.mark.parametrize("job", ["features_trend", "features_momentum",
                                 "backtest_series_baselines", "series_profile",
                                 "attach_predictions", "metrics_frame"])
def test_series_pipelines_shuffle_once(spark, data_root, job):
    text = plan_text(getattr(panel, job)(spark, os.path.join(data_root, "sf0.001")))
    assert hash_exchanges(text) == 1, text
    assert "hashpartitioning(id" in text


@pytest.mark.parametrize("job", ["lag_features", "backtest_series_baselines", "sort_panel",
                                 "series_profile"])
def test_no_python_in_native_jobs(spark, data_root, job):
    text = plan_text(getattr(panel, job)(spark, os.path.join(data_root, "sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text


def test_feed_scan_is_pruned(spark, data_root):
    text = plan_text(pos.daily_total(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "till_no" not in scan and "recorded_at" not in scan


def test_series_filter_reaches_the_scan(spark, data_root):
    from tidecast.operators import selection
    p = panel.load_panel(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(selection.select_series(p, "HOME_1_003_CA_1_validation"))
    scan = [line for line in text.splitlines() if "sales_wide" in line][0]
    assert "PushedFilters: [IsNotNull(id), EqualTo(id," in scan


def test_weekly_prices_reuse_series_partitioning(spark, data_root):
    """Without broadcasting, panel rows are not shuffled on (store, item, week) for
    the price lookup; one partitioning on id serves the week's price and the change."""
    from tidecast.plans import prices
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(prices.attach_weekly_prices(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = text.splitlines()
    top = next(i for i, line in enumerate(lines) if "Union" in line)
    above_union = [line for line in lines[:top] if "Exchange" in line]
    assert len(above_union) == 1 and "hashpartitioning(id" in above_union[0], text


def broadcast_keys(text: str) -> list[str]:
    """The join keys of every broadcast join."""
    return [line.split("BroadcastHashJoin ")[1].split("]")[0] for line in text.splitlines()
            if "BroadcastHashJoin " in line]


def test_no_task_unpivots_most_series(spark, data_root, monkeypatch):
    from pyspark.sql import functions as F
    from tidecast.sources import wide_sales
    monkeypatch.setattr(wide_sales, "DAYS_PER_TASK", 5_000)
    rows = panel.load_panel(spark, os.path.join(data_root, "sf0.001"))
    parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert max(parts) < sum(parts) / 2, parts


@pytest.mark.parametrize("job", ["attach_weekly_prices", "price_change_effects"])
def test_priced_days_stay_spread(spark, data_root, job):
    """Parts are not merged by their bytes, and no table of prices or series is broadcast."""
    from tidecast.plans import prices
    text = plan_text(getattr(prices, job)(spark, os.path.join(data_root, "sf0.001")))
    above_union = text[:text.index("Union")]
    assert above_union.count("Exchange") == above_union.count("REPARTITION_BY_NUM") == 1, text
    assert all(keys.startswith("[d#") for keys in broadcast_keys(text)), text


def test_hierarchy_stays_spread(spark, data_root):
    from tidecast.plans import forecasts
    text = plan_text(forecasts.score_hierarchy(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" not in text
    windows = [line for line in text.splitlines() if "Exchange hashpartitioning(level" in line
               and "REPARTITION_BY_NUM" in line]
    assert len(windows) == 1, text


def test_learned_days_are_not_broadcast(spark):
    from tidecast.models import direct
    day = "DATE '2024-01-01' AS date"
    known = spark.range(3).selectExpr("CAST(id AS STRING) AS id", day, "1.0D AS scale")
    sales = spark.range(1, 2).selectExpr("CAST(id AS STRING) AS id", day, "3L AS sales")
    rows = direct.with_sales(known, sales)
    assert "Broadcast" not in plan_text(rows)
    assert [r["sales"] for r in rows.collect()] == [3]
