"""Property tests: window features and baseline backtests against plain pandas.

Hypothesis generates small made-up panels with NULL values, short series and several
ids; the Spark results must equal a straightforward pandas computation, and the
rolling features must not look at later rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidecast.operators import baselines, features
from tidecast.spec import FoldSpec, SeriesSpec

values = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=30)),
                  min_size=1, max_size=90)
panels = st.lists(values, min_size=1, max_size=3)


def to_frame(spark, series_list):
    rows = [(f"s{k}", dt.date(2021, 1, 1) + dt.timedelta(days=i), v)
            for k, vals in enumerate(series_list) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "id string, date date, sales bigint")


def expected_features(series_list) -> pd.DataFrame:
    out = []
    for k, vals in enumerate(series_list):
        y = pd.Series([np.nan if v is None else float(v) for v in vals])
        prev = y.shift(1)
        df = pd.DataFrame({"id": f"s{k}", "pos": range(len(vals))})
        df["lag_7"] = y.shift(7)
        df["roll_7"] = prev.rolling(7).mean()
        df["roll_28"] = prev.rolling(28).mean()
        df["roll_std_7"] = prev.rolling(7).std()
        df["roll_in_28"] = y.rolling(28).mean()
        cum = y.fillna(0).cumsum()
        df["cum_sales"] = cum.where(y.notna())
        out.append(df)
    return pd.concat(out, ignore_index=True)


COLS = ["lag_7", "roll_7", "roll_28", "roll_std_7", "roll_in_28", "cum_sales"]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(panels)
def test_window_features_match_pandas(spark, series_list):
    got = features.panel_features(to_frame(spark, series_list)).select(
        "id", "date", *COLS).toPandas()
    got["pos"] = (pd.to_datetime(got["date"]) - pd.Timestamp("2021-01-01")).dt.days
    merged = expected_features(series_list).merge(got, on=["id", "pos"], suffixes=("_w", "_g"))
    assert len(merged) == sum(len(v) for v in series_list)
    for c in COLS:
        a = merged[f"{c}_w"].to_numpy(float)
        b = merged[f"{c}_g"].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-9), c


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values.filter(lambda v: len(v) >= 40), st.integers(min_value=0, max_value=39))
def test_features_ignore_later_rows(spark, vals, cut):
    full = features.panel_features(to_frame(spark, [vals])).select("date", *COLS)
    changed = vals[:cut] + [7 if v is None else v + 1 for v in vals[cut:]]
    alt = features.panel_features(to_frame(spark, [changed])).select("date", *COLS)
    preceding = ["lag_7", "roll_7", "roll_28", "roll_std_7"]
    a = full.toPandas().sort_values("date").head(cut + 1)
    b = alt.toPandas().sort_values("date").head(cut + 1)
    pd.testing.assert_frame_equal(a[preceding].reset_index(drop=True),
                                  b[preceding].reset_index(drop=True))


def brute_force_backtest(vals, k=4, h=28, window=7, season=7):
    y = [np.nan if v is None else float(v) for v in vals]
    n = len(y)
    out = {}
    for f in range(1, k + 1):
        t = n - (k - f + 1) * h
        if t < 1:
            continue
        train, test = y[:t], y[t:t + h]
        tail = train[-window:]
        preds = {
            "naive": [train[-1]] * len(test),
            "moving_avg_7": [np.nan if any(np.isnan(tail)) else float(np.mean(tail))] * len(test),
            "seasonal_naive_7": ([train[-season:][(s % season)] for s in range(len(test))]
                                 if t >= season else [np.nan] * len(test)),
        }
        for m, p in preds.items():
            e = np.array(test) - np.array(p)
            out[(m, f)] = float(np.sqrt(np.mean(e ** 2))) if not np.isnan(e).any() else None
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=20)),
                min_size=20, max_size=160))
def test_backtest_matches_brute_force(spark, vals):
    res = baselines.backtest(to_frame(spark, [vals]), SeriesSpec(), FoldSpec())
    got = {(r.model, r.fold): r.RMSE for r in res.collect()}
    want = brute_force_backtest(vals)
    assert set(got) == set(want)
    for key, w in want.items():
        if w is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(w, rel=1e-9, abs=1e-9), key


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]),
                          st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
                min_size=1, max_size=120))
def test_exact_median_matches_numpy(spark, pairs):
    from tidecast.operators.ordering import exact_median
    rows = [(g, v, f"r{i:04d}") for i, (g, v) in enumerate(pairs)]
    rows += [("hot", float(i % 7), f"h{i:04d}") for i in range(200)]   # one group dominates
    df = spark.createDataFrame(rows, "g string, v double, rid string")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", "rid").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for gg, v, _ in rows if gg == g and v is not None]
        if vals:
            want[g] = float(np.median(vals))
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g] == pytest.approx(w, rel=1e-12, abs=1e-12)
