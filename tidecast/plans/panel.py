"""Jobs over the curated daily panel built from the wide sales file and the calendar.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Jobs that publish files write under the session's shared
output folder (see ``tidecast.session.output_dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import baselines, features, reshape, selection, splits
from tidecast.sinks import writers
from tidecast.session import data_key, output_dir
from tidecast.sources import calendar as cal_src
from tidecast.sources.tables import read_table
from tidecast.sources.wide_sales import read_wide_csv, read_wide_parquet, spread_series
from tidecast.spec import TREND_FEATURES, FoldSpec, SeriesSpec


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wide_parquet(spark, os.path.join(data_dir, "sales_wide.parquet"))


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_days")


def load_curated(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """The dated panel rows of a dataset that ``curate_sales`` published.

    Filters on ``year`` and ``month`` skip the other months' files.
    """
    panel = spark.read.parquet(path)
    return panel if ids is None else selection.restrict_to_series(panel, ids)


def load_panel(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """The long panel (rows without a calendar date included).

    ``ids`` (a list or a frame with an ``id`` column) keeps only those series; the
    restriction is applied to the wide rows, before anything is unpivoted.
    """
    wide = spread_series(load_wide(spark, data_dir))
    if ids is not None:
        wide = selection.restrict_to_series(wide, ids)
    return reshape.curate_panel(wide, load_calendar(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str, ids=None,
                  curated: str | None = None) -> DataFrame:
    """Dated panel rows with every per-series feature (of ``ids`` only, if given).

    The panel is read from the published dataset ``curated`` if that is given.

    Every feature looks only at its own series, so restricting first changes nothing
    but the work done.
    """
    panel = load_curated(spark, curated, ids) if curated else load_panel(spark, data_dir, ids)
    return features.panel_features(panel,
                                   load_calendar(spark, data_dir))


# --- reshaping and sinks -------------------------------------------------------------

def curate_sales(spark: SparkSession, data_dir: str, wide_csv: str | None = None,
                 path: str | None = None) -> DataFrame:
    """Wide file and calendar to the long panel, published as partitioned Parquet.

    The wide file is the table ``sales_wide`` or the headed CSV ``wide_csv``; the dataset
    goes to ``path`` or the job's output folder. Returns every panel row; rows without a
    calendar date are not written.
    """
    wide = read_wide_csv(spark, wide_csv) if wide_csv else load_wide(spark, data_dir)
    panel = reshape.curate_panel(spread_series(wide), load_calendar(spark, data_dir))
    writers.write_curated(panel, path or output_dir(spark, "curated_panel", data_key(data_dir)))
    return panel


def write_curated_partitions(spark: SparkSession, data_dir: str, partitions=None) -> DataFrame:
    """Rewrite chosen (year, month) partitions of the curated panel; report what was written."""
    path = output_dir(spark, "curated_panel", data_key(data_dir))
    writers.write_curated(load_panel(spark, data_dir), path, partitions)
    return writers.partition_summary(spark, path, partitions)


def normalize_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_src.normalize_calendar(load_calendar(spark, data_dir))


def unpivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.unpivot_days(load_wide(spark, data_dir))


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = reshape.join_calendar(reshape.unpivot_days(load_wide(spark, data_dir)),
                                   load_calendar(spark, data_dir))
    return joined.select("id", "d", "sales", "date", "wm_yr_wk", "year", "month")


# --- selection -----------------------------------------------------------------------

def select_series(spark: SparkSession, data_dir: str, series_id: str | None = None) -> DataFrame:
    """Rows of one series by date; by default the series of highest mean sales."""
    panel = load_panel(spark, data_dir)
    if series_id is None:
        chosen = selection.top_n_series(panel, 1).select("id").scalar()
    else:
        chosen = F.lit(series_id)
    return selection.select_series(panel, chosen)


def restrict_to_series(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Dated panel rows of the given ids; by default the top 10 by mean sales."""
    panel = reshape.dated(load_panel(spark, data_dir))
    chosen = ids if ids is not None else selection.top_n_series(panel, 10).select("id")
    return selection.restrict_to_series(panel, chosen).select(
        "id", "store_id", "item_id", "date", "sales")


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.sort_panel(load_panel(spark, data_dir))


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.series_mean(load_panel(spark, data_dir))


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.distinct_series(load_panel(spark, data_dir))


def top_n_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return selection.top_n_series(load_panel(spark, data_dir), n)


def first_n_series(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return selection.first_n_series(load_panel(spark, data_dir), n)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.series_profile(load_panel(spark, data_dir))


def weekly_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store, department and calendar week of the curated panel."""
    return selection.weekly_rollup(load_panel(spark, data_dir))


# --- splits --------------------------------------------------------------------------

def fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    out = splits.fold_bounds(reshape.dated(load_panel(spark, data_dir)))
    return out.select("id", "fold", "fold_start", "fold_end", "test_start", "test_end", "n_train")


def rolling_origin_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.rolling_origin_splits(reshape.dated(load_panel(spark, data_dir)),
                                        folds=FoldSpec(4, 28, 180))


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-matrix rows that survive both burn-ins (the model-ready rows)."""
    feats = load_features(spark, data_dir)
    return features.drop_incomplete(feats, ["lag_7", "roll_7", *TREND_FEATURES, "sales"])


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_rows(spark, data_dir).select("id", "date", "sales", "lag_7", "roll_56")


def holdout_split(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    out = splits.holdout_split(trend_rows(spark, data_dir), horizon)
    return out.select("id", "date", "role", "steps_back")


# --- features ------------------------------------------------------------------------

def _feature_query(spark, data_dir, cols, with_calendar=False):
    cal = load_calendar(spark, data_dir) if with_calendar else None
    return features.panel_features(load_panel(spark, data_dir), cal).select(*cols)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir,
                          ["id", "date", "sales", "lag_1", "lag_7", "lag_14", "lag_28"])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir,
                          ["id", "date", "roll_7", "roll_14", "roll_28", "roll_56"])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir,
                          ["id", "date", "roll_std_7", "roll_std_14", "roll_std_28"])


def rolling_mean_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "roll_in_28", "roll_in_56"])


def cumulative_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "sales", "cum_sales"])


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "dow", "dom", "week", "month",
                                            "quarter"])


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "is_month_start", "is_month_end",
                                            "is_weekend"])


def snap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "state_id", "snap"], True)


def event_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "is_event"], True)


def lag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "lag7_over_roll28",
                                            "lag14_over_roll28", "lag28_over_roll28"])


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "mom_7_28", "mom_14_28", "mom_28_28"])


def lag_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_query(spark, data_dir, ["id", "date", "z_7_28"])


RICH_COLUMNS = ["id", "date", "sales", "lag_7", "lag_14", "lag_28", "roll_7", "roll_28",
                "roll_56", "snap", "is_event", "is_weekend", "dow", "dom", "week", "quarter",
                "is_month_start", "is_month_end"]


def features_rich(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.burn_in(load_features(spark, data_dir)).select(*RICH_COLUMNS)


def features_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.burn_in(load_features(spark, data_dir)).select(
        "id", "date", "sales", "lag_7", "roll_28", "roll_std_28", "cum_sales")


def features_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.burn_in(load_features(spark, data_dir)).select(
        "id", "date", "sales", "lag7_over_roll28", "lag14_over_roll28", "lag28_over_roll28",
        "mom_7_28", "mom_14_28", "mom_28_28", "z_7_28")


# --- baseline forecasts --------------------------------------------------------------

def _future(spark, data_dir, model):
    fc = baselines.future_forecasts(reshape.dated(load_panel(spark, data_dir)), SeriesSpec(), 28)
    return fc.where(F.col("model") == model).select(
        "id", F.col("step").cast("int").alias("step"), "date", "pred")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _future(spark, data_dir, "naive")


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _future(spark, data_dir, "moving_avg_7")


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _future(spark, data_dir, "seasonal_naive_7")


def metrics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.holdout_metrics(reshape.dated(load_panel(spark, data_dir)))


def backtest_series_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    res = baselines.backtest(reshape.dated(load_panel(spark, data_dir)))
    return res.select("id", "model", F.col("fold").cast("int").alias("fold"), "MAE", "RMSE",
                      "MAPE", "SMAPE", "fold_start", "fold_end")


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = SeriesSpec()
    panel = reshape.dated(load_panel(spark, data_dir))
    tails = baselines.fold_tails(baselines.rank_series(panel, spec), spec)
    steps = baselines.fold_steps(tails, spec)
    return steps.select("id", "model", F.col("fold").cast("int").alias("fold"),
                        F.col("step").cast("int").alias("step"), "date", "actual", "pred")


# --- DuckDB statements of what the panel jobs return ----------------------------------
# Each is a self-contained query over the input tables registered as views under
# their names; tests compare the jobs with them.

# The curated panel: distinct wide rows unpivoted (NULL cells kept), calendar joined.
PANEL_CTE = """
wide AS (SELECT DISTINCT * FROM sales_wide),
long AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales
  FROM wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
),
panel AS (
  SELECT l.id, l.item_id, l.dept_id, l.cat_id, l.store_id, l.state_id, l.d,
         c.date, c.wm_yr_wk, c.year, c.month, CAST(l.sales AS BIGINT) AS sales
  FROM long l LEFT JOIN calendar_days c ON c.d = l.d
),
dated AS (SELECT * FROM panel WHERE date IS NOT NULL)
"""

CURATE_SALES_SQL = "WITH " + PANEL_CTE + "SELECT * FROM panel"

UNPIVOT_DAYS_SQL = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, CAST(sales AS BIGINT) AS sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
"""

JOIN_CALENDAR_SQL = """
WITH long AS (
  SELECT id, d, sales FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
)
SELECT l.id, l.d, CAST(l.sales AS BIGINT) AS sales, c.date, c.wm_yr_wk, c.year, c.month
FROM long l LEFT JOIN calendar_days c ON c.d = l.d
"""

NORMALIZE_CALENDAR_SQL = """
SELECT d, date, wm_yr_wk, year, month, event_name_1, snap_ca, snap_tx, snap_wi
FROM calendar_days
"""

SERIES_MEAN_SQL = "WITH " + PANEL_CTE + """
SELECT id, avg(sales) AS mean_sales, count(sales) AS days,
       count(*) FILTER (WHERE sales IS NULL) AS null_days
FROM dated GROUP BY id
"""

DISTINCT_SERIES_SQL = "WITH " + PANEL_CTE + """
SELECT id, min(item_id) AS item_id, min(dept_id) AS dept_id, min(cat_id) AS cat_id,
       min(store_id) AS store_id, min(state_id) AS state_id,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates
FROM dated GROUP BY id
"""

TOP_N_SERIES_SQL = "WITH " + PANEL_CTE + """,
means AS (SELECT id, avg(sales) AS mean_sales FROM dated GROUP BY id)
SELECT id, mean_sales,
       CAST(row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, id) AS INTEGER) AS rank
FROM means QUALIFY rank <= 10
"""

FIRST_N_SERIES_SQL = "WITH " + PANEL_CTE + """,
keys AS (SELECT DISTINCT id, store_id, item_id FROM panel)
SELECT id, store_id, item_id,
       CAST(row_number() OVER (ORDER BY store_id NULLS LAST, item_id NULLS LAST, id NULLS LAST)
            AS INTEGER) AS rank
FROM keys QUALIFY rank <= 20
"""

SELECT_SERIES_SQL = "WITH " + PANEL_CTE + """,
top AS (SELECT id FROM dated GROUP BY id ORDER BY avg(sales) DESC NULLS LAST, id LIMIT 1)
SELECT id, date, sales, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS rn
FROM dated WHERE id = (SELECT id FROM top)
"""

RESTRICT_TO_SERIES_SQL = "WITH " + PANEL_CTE + """,
top AS (SELECT id FROM dated GROUP BY id ORDER BY avg(sales) DESC NULLS LAST, id LIMIT 10)
SELECT id, store_id, item_id, date, sales FROM dated WHERE id IN (SELECT id FROM top)
"""

SORT_PANEL_SQL = "WITH " + PANEL_CTE + """
SELECT id, d, store_id, item_id, date,
       row_number() OVER (ORDER BY store_id NULLS LAST, item_id NULLS LAST, date NULLS LAST,
                          id NULLS LAST, d NULLS LAST) AS pos,
       CAST(row_number() OVER (PARTITION BY id ORDER BY date NULLS LAST, d NULLS LAST)
            AS INTEGER) AS series_pos
FROM panel
"""

SERIES_PROFILE_SQL = "WITH " + PANEL_CTE + """,
runs AS (
  SELECT id, date, sales,
         sum(CASE WHEN sales = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY date) AS k
  FROM dated
),
zero_runs AS (SELECT id, k, count(*) FILTER (WHERE sales = 0) AS z FROM runs GROUP BY id, k)
SELECT p.id, count(*) AS days, count(*) FILTER (WHERE sales IS NULL) AS null_days,
       count(*) FILTER (WHERE sales = 0) AS zero_days,
       CASE WHEN count(sales) > 0
            THEN (count(*) FILTER (WHERE sales = 0)) / count(sales) END AS zero_share,
       min(date) FILTER (WHERE sales > 0) AS first_sale,
       CAST((SELECT max(z) FROM zero_runs r WHERE r.id = p.id) AS INTEGER) AS longest_zero_run,
       sum(sales) AS total
FROM dated p GROUP BY p.id
"""

# Rows numbered per series, tagged with each of the four folds they take part in.
FOLDS_CTE = """
ranked AS (
  SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM dated
),
folded AS (
  SELECT r.*, f.fold, r.n - (5 - f.fold) * 28 AS t
  FROM ranked r, (SELECT unnest(range(1, 5)) AS fold) f
  WHERE r.n - (5 - f.fold) * 28 >= 1
)
"""

FOLD_BOUNDS_SQL = "WITH " + PANEL_CTE + "," + FOLDS_CTE + """
SELECT id, CAST(fold AS INTEGER) AS fold,
       min(date) FILTER (WHERE rn = 1) AS fold_start, max(date) FILTER (WHERE rn = t) AS fold_end,
       max(date) FILTER (WHERE rn = t + 1) AS test_start,
       max(date) FILTER (WHERE rn = t + 28) AS test_end, CAST(max(t) AS INTEGER) AS n_train
FROM folded GROUP BY id, fold
"""

ROLLING_ORIGIN_SPLITS_SQL = "WITH " + PANEL_CTE + "," + FOLDS_CTE + """
SELECT id, date, CAST(fold AS INTEGER) AS fold,
       CASE WHEN rn <= t THEN 'train' ELSE 'test' END AS role
FROM folded WHERE rn <= t + 28
"""

# Window features over the W rows before (or ending at) each row, NULL unless complete.
FEATURES_CTE = """
w AS (
  SELECT id, date, state_id, d, sales,
    CAST(lag(sales, 1) OVER s AS DOUBLE) AS lag_1,
    CAST(lag(sales, 7) OVER s AS DOUBLE) AS lag_7,
    CAST(lag(sales, 14) OVER s AS DOUBLE) AS lag_14,
    CAST(lag(sales, 28) OVER s AS DOUBLE) AS lag_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_7,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
         THEN avg(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_14,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
         THEN avg(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) = 56
         THEN avg(sales) OVER (s ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) END AS roll_56,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END
         AS roll_std_7,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END
         AS roll_std_14,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
         AS roll_std_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
         THEN avg(sales) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS roll_in_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 55 PRECEDING AND CURRENT ROW) = 56
         THEN avg(sales) OVER (s ROWS BETWEEN 55 PRECEDING AND CURRENT ROW) END AS roll_in_56,
    CASE WHEN sales IS NOT NULL
         THEN CAST(sum(sales) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS BIGINT) END AS cum_sales
  FROM dated
  WINDOW s AS (PARTITION BY id ORDER BY date)
),
feat AS (
  SELECT w.*,
    CAST(isodow(w.date) - 1 AS INTEGER) AS dow, CAST(dayofmonth(w.date) AS INTEGER) AS dom,
    CAST(weekofyear(w.date) AS INTEGER) AS week, CAST(month(w.date) AS INTEGER) AS month,
    CAST(quarter(w.date) AS INTEGER) AS quarter,
    CAST(dayofmonth(w.date) = 1 AS INTEGER) AS is_month_start,
    CAST(w.date = last_day(w.date) AS INTEGER) AS is_month_end,
    CAST(isodow(w.date) >= 6 AS INTEGER) AS is_weekend,
    lag_7 / (roll_28 + 1e-6) AS lag7_over_roll28,
    lag_14 / (roll_28 + 1e-6) AS lag14_over_roll28,
    lag_28 / (roll_28 + 1e-6) AS lag28_over_roll28,
    lag_7 - roll_28 AS mom_7_28, lag_14 - roll_28 AS mom_14_28, lag_28 - roll_28 AS mom_28_28,
    (lag_7 - roll_28) / (coalesce(roll_std_28, 0) + 1e-6) AS z_7_28,
    CAST(CASE w.state_id WHEN 'CA' THEN coalesce(c.snap_ca, 0) WHEN 'TX' THEN coalesce(c.snap_tx, 0)
                       WHEN 'WI' THEN coalesce(c.snap_wi, 0) ELSE 0 END AS INTEGER) AS snap,
    CAST(c.event_name_1 IS NOT NULL AS INTEGER) AS is_event
  FROM w LEFT JOIN calendar_days c ON c.d = w.d
)
"""

_FEATURES = "WITH " + PANEL_CTE + "," + FEATURES_CTE

LAG_FEATURES_SQL = _FEATURES + "SELECT id, date, sales, lag_1, lag_7, lag_14, lag_28 FROM feat"
ROLLING_MEAN_SQL = _FEATURES + "SELECT id, date, roll_7, roll_14, roll_28, roll_56 FROM feat"
ROLLING_STD_SQL = _FEATURES + "SELECT id, date, roll_std_7, roll_std_14, roll_std_28 FROM feat"
ROLLING_MEAN_INCLUSIVE_SQL = _FEATURES + "SELECT id, date, roll_in_28, roll_in_56 FROM feat"
CUMULATIVE_SUM_SQL = _FEATURES + "SELECT id, date, sales, cum_sales FROM feat"
CALENDAR_PARTS_SQL = _FEATURES + "SELECT id, date, dow, dom, week, month, quarter FROM feat"
CALENDAR_FLAGS_SQL = _FEATURES + \
    "SELECT id, date, is_month_start, is_month_end, is_weekend FROM feat"
SNAP_FLAG_SQL = _FEATURES + "SELECT id, date, state_id, snap FROM feat"
EVENT_FLAG_SQL = _FEATURES + "SELECT id, date, is_event FROM feat"
LAG_RATIOS_SQL = _FEATURES + \
    "SELECT id, date, lag7_over_roll28, lag14_over_roll28, lag28_over_roll28 FROM feat"
MOMENTUM_SQL = _FEATURES + "SELECT id, date, mom_7_28, mom_14_28, mom_28_28 FROM feat"
LAG_ZSCORE_SQL = _FEATURES + "SELECT id, date, z_7_28 FROM feat"
FEATURES_RICH_SQL = _FEATURES + """
SELECT id, date, sales, lag_7, lag_14, lag_28, roll_7, roll_28, roll_56, snap, is_event,
       is_weekend, dow, dom, week, quarter, is_month_start, is_month_end
FROM feat WHERE lag_7 IS NOT NULL AND roll_7 IS NOT NULL
"""
FEATURES_TREND_SQL = _FEATURES + """
SELECT id, date, sales, lag_7, roll_28, roll_std_28, cum_sales
FROM feat WHERE lag_7 IS NOT NULL AND roll_7 IS NOT NULL
"""
FEATURES_MOMENTUM_SQL = _FEATURES + """
SELECT id, date, sales, lag7_over_roll28, lag14_over_roll28, lag28_over_roll28,
       mom_7_28, mom_14_28, mom_28_28, z_7_28
FROM feat WHERE lag_7 IS NOT NULL AND roll_7 IS NOT NULL
"""
_TREND_COMPLETE = """
WHERE lag_7 IS NOT NULL AND roll_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_28 IS NOT NULL
  AND roll_28 IS NOT NULL AND roll_56 IS NOT NULL AND roll_std_28 IS NOT NULL
  AND cum_sales IS NOT NULL AND sales IS NOT NULL
"""
DROP_INCOMPLETE_SQL = _FEATURES + "SELECT id, date, sales, lag_7, roll_56 FROM feat" + \
    _TREND_COMPLETE
HOLDOUT_SPLIT_SQL = _FEATURES + """,
kept AS (SELECT id, date FROM feat """ + _TREND_COMPLETE + """)
SELECT id, date,
       CASE WHEN row_number() OVER (PARTITION BY id ORDER BY date DESC) <= 28
            THEN 'test' ELSE 'train' END AS role,
       CAST(row_number() OVER (PARTITION BY id ORDER BY date DESC) AS INTEGER) AS steps_back
FROM kept
"""

# Forecasts from a training tail ending at row t of a series, for the next 28 rows.
TAIL_AGGREGATES = """
  max(sales) FILTER (WHERE rn = t) AS naive,
  CASE WHEN count(*) FILTER (WHERE rn > t - 7 AND rn <= t AND sales IS NULL) = 0
       THEN avg(sales) FILTER (WHERE rn > t - 7 AND rn <= t) END AS moving,
  CASE WHEN max(t) >= 7 THEN list(sales ORDER BY rn) FILTER (WHERE rn > t - 7 AND rn <= t) END
       AS tail
"""

_FUTURE = "WITH " + PANEL_CTE + """,
ranked AS (
  SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY id) AS t
  FROM dated
),
fc AS (SELECT id, max(date) AS last_date, """ + TAIL_AGGREGATES + """ FROM ranked GROUP BY id),
steps AS (
  SELECT id, CAST(s AS INTEGER) AS step, CAST(last_date + CAST(s AS INTEGER) AS DATE) AS date,
         naive, moving, tail
  FROM fc, (SELECT unnest(range(1, 29)) AS s)
)
"""
NAIVE_FORECAST_SQL = _FUTURE + "SELECT id, step, date, CAST(naive AS DOUBLE) AS pred FROM steps"
MOVING_AVERAGE_FORECAST_SQL = _FUTURE + \
    "SELECT id, step, date, CAST(moving AS DOUBLE) AS pred FROM steps"
SEASONAL_NAIVE_FORECAST_SQL = _FUTURE + \
    "SELECT id, step, date, CAST(tail[((step - 1) % 7) + 1] AS DOUBLE) AS pred FROM steps"

# Baselines on every fold: forecasts per (series, fold), paired with the test actuals.
BACKTEST_STEPS_CTE = """
fc AS (
  SELECT id, fold, max(t) AS t, min(date) FILTER (WHERE rn = 1) AS fold_start,
         max(date) FILTER (WHERE rn = t) AS fold_end, """ + TAIL_AGGREGATES + """
  FROM folded GROUP BY id, fold
),
steps AS (
  SELECT f.id, f.fold, f.fold_start, f.fold_end, CAST(r.rn - f.t AS INTEGER) AS step, r.date,
         r.sales AS actual, m.model,
         CAST(CASE m.model WHEN 'naive' THEN f.naive WHEN 'moving_avg_7' THEN f.moving
              ELSE f.tail[((r.rn - f.t - 1) % 7) + 1] END AS DOUBLE) AS pred
  FROM fc f JOIN ranked r ON r.id IS NOT DISTINCT FROM f.id AND r.rn > f.t AND r.rn <= f.t + 28,
       (VALUES ('naive'), ('moving_avg_7'), ('seasonal_naive_7')) m(model)
)
"""

METRIC_COLUMNS = """
  CASE WHEN count(*) FILTER (WHERE actual IS NULL OR pred IS NULL) = 0
       THEN avg(abs(actual - pred)) END AS MAE,
  CASE WHEN count(*) FILTER (WHERE actual IS NULL OR pred IS NULL) = 0
       THEN sqrt(avg((actual - pred) * (actual - pred))) END AS RMSE,
  CASE WHEN count(*) FILTER (WHERE actual IS NULL OR pred IS NULL) = 0
       THEN 100 * avg(abs(actual - pred) / greatest(abs(actual), 1e-9)) END AS MAPE,
  CASE WHEN count(*) FILTER (WHERE actual IS NULL OR pred IS NULL) = 0
       THEN 100 * avg(abs(pred - actual) / ((abs(actual) + abs(pred) + 1e-9) / 2)) END AS SMAPE
"""

BACKTEST_SERIES_BASELINES_SQL = "WITH " + PANEL_CTE + "," + FOLDS_CTE + "," + \
    BACKTEST_STEPS_CTE + """
SELECT id, model, CAST(fold AS INTEGER) AS fold, """ + METRIC_COLUMNS + """, fold_start, fold_end
FROM steps GROUP BY id, model, fold, fold_start, fold_end
"""

ATTACH_PREDICTIONS_SQL = "WITH " + PANEL_CTE + "," + FOLDS_CTE + "," + BACKTEST_STEPS_CTE + """
SELECT id, model, CAST(fold AS INTEGER) AS fold, step, date, actual, pred FROM steps
"""

METRICS_FRAME_SQL = "WITH " + PANEL_CTE + """,
ranked AS (
  SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM dated
),
folded AS (SELECT *, 1 AS fold, n - 28 AS t FROM ranked WHERE n - 28 >= 1),
""" + BACKTEST_STEPS_CTE + """,
scored AS (
  SELECT id, model, """ + METRIC_COLUMNS + """,
    CASE WHEN count(*) FILTER (WHERE actual IS NULL OR pred IS NULL) = 0
         THEN 100 * avg(abs((actual - pred) / (actual + 1e-5))) END AS MAPE_offset
  FROM steps GROUP BY id, model
)
SELECT id, model, MAE, RMSE, MAPE, MAPE_offset, SMAPE FROM scored
"""

WEEKLY_STORE_ROLLUP_SQL = "WITH " + PANEL_CTE + """
SELECT store_id, dept_id, wm_yr_wk, min(date) AS week_start, count(DISTINCT id) AS series,
       count(*) AS days, count(*) FILTER (WHERE sales IS NULL) AS null_days,
       sum(sales) AS units
FROM dated GROUP BY store_id, dept_id, wm_yr_wk
"""
