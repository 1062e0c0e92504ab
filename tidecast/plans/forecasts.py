"""Forecasts for planning: made from a published panel, without any later sales.

Jobs take ``(spark, data_dir)``. They publish the curated panel first, or read the one at
``curated``, save what they choose or fit, and forecast from what they saved.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions import metrics as M
from tidecast.models import direct
from tidecast.operators import choice, hierarchy, prices, smoothing
from tidecast.plans import panel as panel_sql
from tidecast.plans import prices as price_sql
from tidecast.plans.panel import load_calendar, load_curated, load_panel
from tidecast.session import cut_lineage, output_dir
from tidecast.sinks import writers
from tidecast.sources.tables import read_table

HORIZON = 28
PAST_ORIGINS = 12            # a model learns from so many origins, four weeks apart


def publish_panel(spark: SparkSession, data_dir: str) -> str:
    """Write the curated panel to a folder of its own and return its path."""
    path = output_dir(spark, "published_panel")
    writers.write_curated(load_panel(spark, data_dir), path)
    return path


def _last_date(panel: DataFrame) -> dt.date | None:
    return panel.agg(F.max("date")).first()[0]


def batch_forecast(spark: SparkSession, data_dir: str, curated: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """The next 28 days of every series by its best baseline.

    The choice per series is saved below ``out_dir`` as ``choices``, the forecasts are made
    from it (see :func:`forecast_from_choices`) and written as the report ``forecasts``.
    """
    curated = curated or publish_panel(spark, data_dir)
    out = out_dir or output_dir(spark, "batch_forecast")
    rows = load_curated(spark, curated).where("sales is not null")
    choice.choose_baselines(rows).write.parquet(os.path.join(out, "choices"))
    result = forecast_from_choices(spark, curated, os.path.join(out, "choices"))
    writers.write_ranking(result, os.path.join(out, "forecasts"), ["id", "date"])
    return result


def forecast_from_choices(spark: SparkSession, curated: str, choices: str) -> DataFrame:
    """Forecasts from the published panel by the models that an earlier run saved."""
    panel = load_curated(spark, curated)
    return choice.forecast_chosen(panel.where("sales is not null"), spark.read.parquet(choices),
                                  _last_date(panel), HORIZON)


def forecast_intervals(spark: SparkSession, data_dir: str, curated: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The batch forecast with a range that about 80 % of days should fall into.

    The range comes from the chosen model's errors in its backtest; ``coverage`` is how much of
    the latest fold the range of the earlier ones would have held. Also written as a report.
    """
    curated = curated or publish_panel(spark, data_dir)
    out = out_dir or output_dir(spark, "forecast_intervals")
    forecast = batch_forecast(spark, data_dir, curated, out)
    choices = spark.read.parquet(os.path.join(out, "choices")).select("id", "model")
    ranges = choice.error_ranges(load_curated(spark, curated).where("sales is not null"), choices)
    result = forecast.join(ranges, "id", "left").select(
        "id", "date", "model", "pred", F.round(F.col("pred") + F.col("low_error"), 6).alias("low"),
        F.round(F.col("pred") + F.col("high_error"), 6).alias("high"), "coverage")
    writers.write_ranking(result, os.path.join(out, "ranges"), ["id", "date"])
    return result


def smoothing_forecast(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Each series' last 28 days by exponential smoothing; errors per series as a report."""
    rows = load_panel(spark, data_dir).where("date is not null").select("id", "date", "sales")
    result = cut_lineage(smoothing.smoothing_forecast(rows, HORIZON))
    errors = result.groupBy("id").agg(M.rmse("sales", "pred").alias("RMSE"),
                                      M.mae("sales", "pred").alias("MAE"))
    writers.write_ranking(errors, report_dir or output_dir(spark, "smoothing_forecast"), ["id"])
    return result


def score_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-weighted errors of the baselines from the total down to single series."""
    panel = cut_lineage(load_panel(spark, data_dir).where("date is not null"))
    priced = prices.attach_weekly_prices(panel, read_table(spark, data_dir, "sell_prices"))
    return hierarchy.score_hierarchy(panel, priced, HORIZON)


def forecast_saved_models(spark: SparkSession, data_dir: str, curated: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """28 days of every series after the panel's last date, and after the day 28 days before.

    For each of the two origins a model is fitted to what was known by then and saved below
    ``out_dir``. Forecasts come from the saved models and are written as the report
    ``forecasts``, with the actual sales where they are known.
    """
    curated = curated or publish_panel(spark, data_dir)
    out = out_dir or output_dir(spark, "forecast_saved_models")
    panel = load_curated(spark, curated)
    last = _last_date(panel)
    if last is None:
        return spark.createDataFrame([], "id string, origin date, date date, step int, "
                                         "actual bigint, pred double")
    origins = [last - dt.timedelta(days=HORIZON * back) for back in range(PAST_ORIGINS + 2)]
    known = cut_lineage(direct.known_at(panel, load_calendar(spark, data_dir), origins, HORIZON))
    for origin, earlier in ((origins[0], origins[1:-1]), (origins[1], origins[2:])):
        direct.fit(known.where(F.col("origin").isin(earlier)), panel, os.path.join(out, str(origin)))
    result = forecast_from_models(spark, curated, data_dir, out, origins[:2])
    writers.write_ranking(result, os.path.join(out, "forecasts"), ["id", "origin", "date"])
    return result


def forecast_from_models(spark: SparkSession, curated: str, data_dir: str, models: str,
                         origins: list[dt.date]) -> DataFrame:
    """Forecasts for ``origins`` by the models saved below ``models``, one for each of them."""
    panel = load_curated(spark, curated)
    ids = panel.select("id").distinct()
    done = None
    for origin in origins:
        known = direct.known_at(panel.where(F.col("date") <= F.lit(origin)),
                                load_calendar(spark, data_dir), [origin], HORIZON)
        part = direct.forecast(spark, os.path.join(models, str(origin)), known)
        # A series that has no row on the day of origin still has its 28 days, without forecast.
        days = ids.select("id", F.lit(origin).alias("origin"),
                          F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"))
        part = days.join(part.drop("date").hint("merge"), ["id", "origin", "step"], "left")
        done = part if done is None else done.unionByName(part)
    done = done.withColumn("date", F.date_add("origin", F.col("step")))
    actual = panel.select("id", "date", F.col("sales").alias("actual"))
    return done.join(actual.hint("merge"), ["id", "date"], "left").select(
        "id", "origin", "date", "step", "actual", "pred")


# --- DuckDB statements of what these jobs return --------------------------------------

_KNOWN_CTE = panel_sql.PANEL_CTE + """,
known AS (SELECT id, date, sales FROM dated WHERE sales IS NOT NULL)
"""

BATCH_FORECAST_SQL = "WITH " + _KNOWN_CTE + "," + panel_sql.FOLDS_CTE.replace("dated", "known") + \
    "," + panel_sql.BACKTEST_STEPS_CTE.replace("steps AS", "tested AS").replace("fc ", "fold_fc ") + """,
errors AS (
  SELECT id, model, fold, """ + panel_sql.METRIC_COLUMNS + """ FROM tested GROUP BY id, model, fold
),
scores AS (
  SELECT id, model, avg(RMSE) AS score, list_position(['naive', 'moving_avg_7',
         'seasonal_naive_7'], model) AS place
  FROM errors GROUP BY id, model HAVING count(RMSE) = count(*)
),
best AS (
  SELECT * FROM scores
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 6), place) = 1
),
whole AS (SELECT id, date, sales, rn, n AS t FROM ranked),
fc AS (SELECT id, """ + panel_sql.TAIL_AGGREGATES + """ FROM whole GROUP BY id),
steps AS (SELECT fc.*, CAST(s AS INTEGER) AS step FROM fc, (SELECT unnest(range(1, 29)) AS s))
SELECT s.id, CAST((SELECT max(date) FROM dated) + s.step AS DATE) AS date, s.step,
       coalesce(b.model, 'naive') AS model, b.score,
       CAST(CASE coalesce(b.model, 'naive') WHEN 'naive' THEN s.naive WHEN 'moving_avg_7'
            THEN s.moving ELSE s.tail[((s.step - 1) % 7) + 1] END AS DOUBLE) AS pred
FROM steps s LEFT JOIN best b ON b.id = s.id
"""

FORECAST_INTERVALS_SQL = BATCH_FORECAST_SQL.rsplit("SELECT s.id", 1)[0].rstrip() + """,
batch AS (SELECT s.id""" + BATCH_FORECAST_SQL.rsplit("SELECT s.id", 1)[1].rstrip() + """),
gaps AS (
  SELECT t.id, t.fold, t.actual - t.pred AS error
  FROM tested t JOIN best b ON b.id = t.id AND b.model = t.model
),
ranges AS (
  SELECT id, quantile_cont(error, 0.1) AS low, quantile_cont(error, 0.9) AS high,
         quantile_cont(error, 0.1) FILTER (WHERE fold < 4) AS old_low,
         quantile_cont(error, 0.9) FILTER (WHERE fold < 4) AS old_high
  FROM gaps GROUP BY id
),
held AS (
  SELECT id, avg(CAST(error BETWEEN old_low - 1e-6 AND old_high + 1e-6 AS INTEGER)) AS coverage
  FROM gaps JOIN ranges USING (id) WHERE fold = 4 GROUP BY id
)
SELECT b.id, b.date, b.model, b.pred, round(b.pred + r.low, 6) AS low,
       round(b.pred + r.high, 6) AS high, h.coverage
FROM batch b LEFT JOIN ranges r ON r.id = b.id LEFT JOIN held h ON h.id = b.id
"""

SCORE_HIERARCHY_SQL = price_sql.ATTACH_WEEKLY_PRICES_SQL.rsplit("SELECT id, date", 1)[0].rstrip() + """,
filled AS (
  SELECT d.* EXCLUDE (sales), CAST(coalesce(d.sales, 0) AS DOUBLE) AS sales,
         coalesce(d.sales, 0) * coalesce(p.sell_price, 0) AS revenue,
         dense_rank() OVER (ORDER BY d.date DESC) AS back
  FROM dated d JOIN priced p ON p.id = d.id AND p.date = d.date
),
ranked AS (
  SELECT id, date, sales, row_number() OVER (PARTITION BY id ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM filled
),
folded AS (SELECT *, 1 AS fold, n - 28 AS t FROM ranked WHERE n - 28 >= 1),
""" + panel_sql.BACKTEST_STEPS_CTE + """,
daily AS (
  SELECT GROUPING_ID(f.state_id, f.store_id, f.cat_id, f.dept_id, f.item_id, f.id) AS level,
         f.state_id, f.store_id, f.cat_id, f.dept_id, f.item_id, f.id, m.model, f.date, f.back,
         sum(f.sales) AS sales, sum(f.revenue) AS revenue, sum(s.pred) AS pred
  FROM filled f CROSS JOIN (VALUES ('naive'), ('moving_avg_7'), ('seasonal_naive_7')) m(model)
  LEFT JOIN steps s ON s.id = f.id AND s.date = f.date AND s.model = m.model
  GROUP BY GROUPING SETS (
    (m.model, f.date, f.back), (f.state_id, m.model, f.date, f.back),
    (f.store_id, m.model, f.date, f.back), (f.cat_id, m.model, f.date, f.back),
    (f.dept_id, m.model, f.date, f.back), (f.state_id, f.cat_id, m.model, f.date, f.back),
    (f.state_id, f.dept_id, m.model, f.date, f.back), (f.store_id, f.cat_id, m.model, f.date, f.back),
    (f.store_id, f.dept_id, m.model, f.date, f.back), (f.item_id, m.model, f.date, f.back),
    (f.item_id, f.state_id, m.model, f.date, f.back), (f.id, m.model, f.date, f.back))
),
moves AS (
  SELECT *, sales - lag(sales) OVER w AS move,
         max(CAST(sales > 0 AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sold
  FROM daily
  WINDOW w AS (PARTITION BY level, state_id, store_id, cat_id, dept_id, item_id, id, model
               ORDER BY date)
),
groups AS (
  SELECT level, model,
         sqrt(avg((sales - pred) * (sales - pred)) FILTER (WHERE back <= 28)
              / nullif(avg(move * move) FILTER (WHERE back > 28 AND sold = 1), 0)) AS error,
         sum(revenue) FILTER (WHERE back BETWEEN 29 AND 56) AS revenue
  FROM moves GROUP BY level, state_id, store_id, cat_id, dept_id, item_id, id, model
)
-- Bits of the grouping id are set for keys that a level leaves out, the first key's highest.
SELECT CAST(list_position([63, 31, 47, 55, 59, 23, 27, 39, 43, 61, 29, 62], level) AS INTEGER)
         AS level, model, count(*) AS groups,
       CASE WHEN sum(revenue) > 0 THEN sum(revenue * error) / sum(revenue) END AS weighted_error
FROM groups WHERE error IS NOT NULL GROUP BY level, model
"""
