"""Hand-worked cases of forecasts, metrics, splits, windows and calendar parts.

All inputs are small series made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidecast.functions import calendar as C
from tidecast.functions import metrics as M
from tidecast.operators import baselines, features, splits
from tidecast.spec import FoldSpec, SeriesSpec

D0 = dt.date(2020, 1, 1)


def series(spark, values, sid="s1", start=D0):
    rows = [(sid, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id string, date date, sales bigint")


def test_future_forecasts_worked_case(spark):
    fc = baselines.future_forecasts(series(spark, list(range(1, 11))), SeriesSpec(), horizon=3)
    got = {(r.model, r.step): r.pred for r in fc.collect()}
    assert [got[("naive", s)] for s in (1, 2, 3)] == [10, 10, 10]
    assert [got[("moving_avg_7", s)] for s in (1, 2, 3)] == [7, 7, 7]
    fc9 = baselines.future_forecasts(series(spark, list(range(1, 11))), SeriesSpec(), horizon=9)
    seasonal = sorted((r.step, r.pred) for r in fc9.collect() if r.model == "seasonal_naive_7")
    assert [p for _, p in seasonal] == [4, 5, 6, 7, 8, 9, 10, 4, 5]


def test_short_history_and_nulls_make_forecasts_null(spark):
    fc = baselines.future_forecasts(series(spark, [1, 2, 3]), SeriesSpec(), horizon=2)
    got = {(r.model, r.step): r.pred for r in fc.collect()}
    assert got[("seasonal_naive_7", 1)] is None
    assert got[("moving_avg_7", 1)] == 2.0          # all rows when fewer than the window
    fc = baselines.future_forecasts(series(spark, [1, None, 3, 4, 5, 6, 7, 8]), SeriesSpec(), 1)
    got = {r.model: r.pred for r in fc.collect()}
    assert got["moving_avg_7"] is None              # a NULL among the last 7 values
    assert got["naive"] == 8.0


def test_metrics_worked_case(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "y double, p double")
    r = df.agg(*M.standard_metrics("y", "p")).first()
    assert r.MAE == pytest.approx(2.333333, abs=1e-6)
    assert r.RMSE == pytest.approx(2.380476, abs=1e-6)
    assert r.MAPE == pytest.approx(13.333333, abs=1e-6)
    assert r.SMAPE == pytest.approx(12.743981, abs=1e-6)


def test_metrics_with_zero_actuals(spark):
    one = spark.createDataFrame([(0.0, 1.0)], "y double, p double")
    r = one.agg(M.mape("y", "p").alias("a"), M.mape_offset("y", "p").alias("b"),
                M.smape("y", "p").alias("c")).first()
    assert r.a == pytest.approx(1e11)
    assert r.b == pytest.approx(1e7)
    assert 199.9 < r.c < 200
    zero = spark.createDataFrame([(0.0, 0.0)], "y double, p double")
    r = zero.agg(M.mape("y", "p").alias("a"), M.mape_offset("y", "p").alias("b"),
                 M.smape("y", "p").alias("c")).first()
    assert (r.a, r.b, r.c) == (0.0, 0.0, 0.0)


def test_metric_is_null_when_any_pair_missing(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 2.0)], "y double, p double")
    assert df.agg(M.rmse("y", "p").alias("r")).first().r is None


def test_rolling_origin_folds(spark):
    df = series(spark, list(range(1, 11)))
    out = splits.rolling_origin_splits(df, SeriesSpec(), FoldSpec(n_splits=2, horizon=3))
    rows = sorted((r.fold, r.role, r.date.day) for r in out.collect())
    train1 = [d for f, role, d in rows if f == 1 and role == "train"]
    test2 = [d for f, role, d in rows if f == 2 and role == "test"]
    assert train1 == [1, 2, 3, 4] and test2 == [8, 9, 10]
    short = splits.rolling_origin_splits(series(spark, list(range(6))), SeriesSpec(),
                                         FoldSpec(n_splits=2, horizon=3))
    assert {r.fold for r in short.collect()} == {2}   # the first fold has no training date


def test_expanding_kfold_23_rows(spark):
    daily = spark.createDataFrame([(D0 + dt.timedelta(days=i), i) for i in range(23)],
                                  "date date, sales bigint")
    out = splits.expanding_kfold(daily, 4)
    tests = {}
    for r in out.collect():
        if r.role == "test":
            tests.setdefault(r.fold, []).append(r.pos)
    assert {f: (min(p), max(p)) for f, p in tests.items()} == \
        {1: (8, 11), 2: (12, 15), 3: (16, 19), 4: (20, 23)}
    train4 = [r.pos for r in out.collect() if r.fold == 4 and r.role == "train"]
    assert sorted(train4) == list(range(1, 20))


def test_window_features_worked_row(spark):
    feats = features.panel_features(series(spark, list(range(1, 61)))).where("sales = 57")
    r = feats.first()
    assert r.lag_7 == 50 and r.roll_7 == 53 and r.roll_28 == 42.5 and r.roll_56 == 28.5
    assert r.roll_in_28 == 43.5
    assert r.roll_std_28 == pytest.approx(8.225975, abs=1e-6)
    assert r.cum_sales == 1653
    assert r.lag7_over_roll28 == pytest.approx(1.176471, abs=1e-6)
    assert r.mom_7_28 == 7.5
    assert r.z_7_28 == pytest.approx(0.911746, abs=1e-6)


def test_burn_in_counts(spark):
    feats = features.panel_features(series(spark, list(range(1, 61))))
    assert features.burn_in(feats).count() == 53
    complete = features.drop_incomplete(feats, ["lag_7", "roll_7", "roll_56", "roll_std_28"])
    assert complete.count() == 4


def test_cumulative_sum_skips_and_keeps_nulls(spark):
    feats = features.panel_features(series(spark, [1, None, 2])).orderBy("date")
    assert [r.cum_sales for r in feats.collect()] == [1, None, 3]


def test_rolling_mean_needs_a_full_frame(spark):
    feats = features.panel_features(series(spark, [1, 2, 3, None, 5, 6, 7, 8, 9, 10, 11, 12]))
    by_day = {r.sales: r.roll_7 for r in feats.collect()}
    assert by_day[8] is None        # frame holds the NULL
    assert by_day[12] == pytest.approx((5 + 6 + 7 + 8 + 9 + 10 + 11) / 7)


@pytest.mark.parametrize("day,dow,week,quarter,weekend,month_end", [
    (dt.date(2016, 1, 3), 6, 53, 1, 1, 0),
    (dt.date(2016, 2, 29), 0, 9, 1, 0, 1),
])
def test_calendar_parts(spark, day, dow, week, quarter, weekend, month_end):
    df = spark.createDataFrame([(day,)], "date date")
    r = df.select(*C.calendar_parts("date"), *C.calendar_flags("date")).first()
    assert (r.dow, r.week, r.quarter, r.is_weekend, r.is_month_end) == \
        (dow, week, quarter, weekend, month_end)


def test_backtest_rows_and_null_fold(spark):
    values = list(range(1, 200))
    values[150] = None                                # inside one fold's test window
    res = baselines.backtest(series(spark, values), SeriesSpec(), FoldSpec())
    assert res.count() == 12
    nulls = {(r.model, r.fold) for r in res.collect() if r.RMSE is None}
    assert nulls and all(m in baselines.model_names() for m, _ in nulls)


def test_summary_is_mean_of_fold_rmse(spark):
    res = baselines.backtest(series(spark, [i % 9 for i in range(300)]), SeriesSpec(), FoldSpec())
    summ = {r.model: r.RMSE for r in baselines.summarize_backtest(res).collect()}
    for model, value in summ.items():
        folds = [r.RMSE for r in res.collect() if r.model == model]
        assert math.isclose(value, sum(folds) / len(folds))


def test_partitioning_does_not_change_results(spark):
    df = series(spark, [(i * 7) % 13 for i in range(400)], "a").unionByName(
        series(spark, [(i * 5) % 11 for i in range(300)], "b"))
    one = baselines.backtest(df.coalesce(1), SeriesSpec(), FoldSpec()).collect()
    many = baselines.backtest(df.repartition(7, F.rand(3)), SeriesSpec(), FoldSpec()).collect()
    key = lambda r: (r.id, r.model, r.fold)
    assert sorted(one, key=key) == sorted(many, key=key)
