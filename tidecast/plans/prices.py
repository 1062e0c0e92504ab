"""Jobs over the price export and the weekly shelf prices."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.models import linear, training
from tidecast.models.grouped import ModelSpec
from tidecast.operators import prices
from tidecast.plans import panel as panel_sql
from tidecast.plans.panel import load_panel
from tidecast.session import output_dir
from tidecast.sinks import writers
from tidecast.sources import price_export
from tidecast.sources.tables import read_table

# Boosted-tree presets of the price forecast: features, trees, rate, leaves.
BASIC = ModelSpec("gbdt", dict(n_trees=100, learning_rate=0.1, num_leaves=31, colsample=0.8,
                               min_leaf=20, seed=42))
ENRICHED = ModelSpec("gbdt", dict(n_trees=200, learning_rate=0.05, num_leaves=64,
                                  colsample=0.8, min_leaf=20, seed=42))


def load_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_export.read_export_table(spark, os.path.join(data_dir, "price_export.parquet"))


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_export.parse_export(load_raw_export(spark, data_dir))


def parse_price_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed export rows, one per (file, date); the per-file count of rows dropped for an
    unusable date is written under ``out_dir``."""
    raw = load_raw_export(spark, data_dir)
    out = out_dir or output_dir(spark, "price_export_quality")
    price_export.dropped_date_rows(raw).write.json(os.path.join(out, "dropped"))
    return price_export.parse_export(raw)


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    out = prices.with_price_diff(load_export(spark, data_dir))
    return out.select("file", "date", "sell_price", "price_diff_7")


def features_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_matrix(load_export(spark, data_dir))


def _score(results: DataFrame, keys) -> DataFrame:
    preds = results.where(F.col("kind") == "pred")
    err = F.col("pred") - F.col("sales")
    return preds.groupBy(*keys).agg(F.sqrt(F.avg(err * err)).alias("RMSE"),
                                    F.avg(F.abs(err)).alias("MAE"))


def linear_price_forecast(spark: SparkSession, data_dir: str,
                          report_dir: str | None = None) -> DataFrame:
    """Least squares per exported series on lag, rolling mean, price and weekday.

    The last 28 rows of a file are held out before incomplete rows are dropped from
    either set, as the forecast would face them.
    """
    feats = prices.export_features(load_export(spark, data_dir))
    tagged = training.tag_holdout(feats, ["file"], 28)
    need = ["sales", *prices.LINEAR_FEATURES]
    complete = tagged.dropna(how="any", subset=need)
    coefs = linear.fit_ols(complete.where(F.col("role") == "train"), ["file"],
                           list(prices.LINEAR_FEATURES), "sales")
    test = complete.where(F.col("role") == "test")
    out = linear.predict_ols(test, coefs, ["file"], list(prices.LINEAR_FEATURES)).select(
        "file", "date", "sales", "pred")
    err = F.col("pred") - F.col("sales")
    report = out.groupBy("file").agg(F.sqrt(F.avg(err * err)).alias("RMSE"),
                                     F.avg(F.abs(err)).alias("MAE"))
    writers.write_report(report, report_dir or output_dir(spark, "linear_price_forecast"), ["file"])
    return out


def price_export_forecast(spark: SparkSession, data_dir: str,
                          report_dir: str | None = None) -> DataFrame:
    """Boosted trees per exported series in a basic and an enriched preset.

    Basic keeps the given features with their NULLs (the trees route missing values);
    enriched uses the complete 11-feature matrix. Both run as one grouped job keyed
    by (file, preset).
    """
    parsed = load_export(spark, data_dir)
    feats = prices.export_features(parsed)
    cols = ["file", "date", "sales", *prices.PRICE_FEATURES]
    basic = feats.where(F.col("sales").isNotNull()).select(*cols, F.lit("basic").alias("preset"))
    enriched = feats.dropna(how="any").select(*cols, F.lit("enriched").alias("preset"))
    rows = basic.unionByName(enriched)
    choices = {"basic": (prices.BASIC_FEATURES, BASIC),
               "enriched": (prices.PRICE_FEATURES, ENRICHED)}
    results = training.fit_groups(rows, ["file", "preset"], list(prices.PRICE_FEATURES), choices,
                                  28, choice_col="preset")
    writers.write_report(_score(results, ["file", "preset"]),
                         report_dir or output_dir(spark, "price_export_forecast"),
                         ["file", "preset"])
    return (results.where(F.col("kind") == "pred")
            .select("file", "preset", "date", "sales", "pred"))


def attach_weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    return prices.attach_weekly_prices(panel, read_table(spark, data_dir, "sell_prices"))


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of constant shelf price per series with its sales and the changes to it."""
    return prices.price_periods(attach_weekly_prices(spark, data_dir))


# --- DuckDB statements of what the price jobs return ----------------------------------

PARSED_EXPORT_CTE = r"""
texts AS (
  SELECT file,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS t_date,
         regexp_replace(sales, '^\s+|\s+$', '', 'g') AS t_sales,
         regexp_replace(lag_7, '^\s+|\s+$', '', 'g') AS t_lag_7,
         regexp_replace(roll_7, '^\s+|\s+$', '', 'g') AS t_roll_7,
         regexp_replace(sell_price, '^\s+|\s+$', '', 'g') AS t_price
  FROM price_export
),
typed AS (
  SELECT file,
    CASE WHEN regexp_matches(t_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_matches(t_sales, '^[+-]?[0-9]{1,18}$') THEN CAST(t_sales AS BIGINT) END
      AS sales,
    CASE WHEN regexp_matches(t_lag_7, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(t_lag_7 AS DOUBLE) END AS lag_7,
    CASE WHEN regexp_matches(t_roll_7, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(t_roll_7 AS DOUBLE) END AS roll_7,
    CASE WHEN regexp_matches(t_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(t_price AS DOUBLE) END AS sell_price
  FROM texts
),
parsed AS (
  SELECT file, date, max(sales) AS sales, max(lag_7) AS lag_7, max(roll_7) AS roll_7,
         max(sell_price) AS sell_price
  FROM typed WHERE date IS NOT NULL GROUP BY file, date
)
"""

PARSE_PRICE_EXPORT_SQL = "WITH " + PARSED_EXPORT_CTE + "SELECT * FROM parsed"

PRICE_DIFF_SQL = "WITH " + PARSED_EXPORT_CTE + """
SELECT file, date, sell_price,
       sell_price - lag(sell_price, 7) OVER (PARTITION BY file ORDER BY date) AS price_diff_7
FROM parsed
"""

FEATURES_PRICE_SQL = "WITH " + PARSED_EXPORT_CTE + """,
f AS (
  SELECT file, date, sales, lag_7,
    CAST(lag(sales, 14) OVER s AS DOUBLE) AS lag_14,
    CAST(lag(sales, 28) OVER s AS DOUBLE) AS lag_28, roll_7,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) = 28
         THEN avg(sales) OVER (s ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) END AS roll_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 55 PRECEDING AND CURRENT ROW) = 56
         THEN avg(sales) OVER (s ROWS BETWEEN 55 PRECEDING AND CURRENT ROW) END AS roll_56,
    sell_price, sell_price - lag(sell_price, 7) OVER s AS price_diff_7,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
    CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend
  FROM parsed WINDOW s AS (PARTITION BY file ORDER BY date)
)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL
"""

ATTACH_WEEKLY_PRICES_SQL = "WITH " + panel_sql.PANEL_CTE + """,
weekly AS (
  SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS sell_price
  FROM sell_prices WHERE sell_price IS NOT NULL GROUP BY 1, 2, 3
),
priced AS (
  SELECT d.id, d.date, d.wm_yr_wk, d.sales, w.sell_price
  FROM dated d LEFT JOIN weekly w USING (store_id, item_id, wm_yr_wk)
)
SELECT id, date, wm_yr_wk, sales, sell_price,
       sell_price - lag(sell_price, 7) OVER (PARTITION BY id ORDER BY date) AS price_diff_7
FROM priced
"""

PRICE_CHANGE_EFFECTS_SQL = ATTACH_WEEKLY_PRICES_SQL.rsplit("SELECT id, date", 1)[0].rstrip() + """,
marked AS (
  SELECT id, date, sales, sell_price,
         sell_price IS DISTINCT FROM lag(sell_price) OVER (PARTITION BY id ORDER BY date) AS new
  FROM priced WHERE sell_price IS NOT NULL
),
numbered AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY id ORDER BY date) AS period FROM marked
),
periods AS (
  SELECT id, CAST(period AS INTEGER) AS period, min(date) AS first_date, max(date) AS last_date,
         min(sell_price) AS sell_price, count(*) AS days,
         CAST(coalesce(sum(sales), 0) AS BIGINT) AS units, avg(sales) AS mean_sales
  FROM numbered GROUP BY id, period
)
SELECT *, sell_price / nullif(lag(sell_price) OVER w, 0) - 1 AS price_change,
       mean_sales / nullif(lag(mean_sales) OVER w, 0) - 1 AS sales_change
FROM periods WINDOW w AS (PARTITION BY id ORDER BY period)
"""
