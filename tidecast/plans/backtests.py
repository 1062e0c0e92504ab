"""Backtest jobs: baseline forecasters scored on rolling-origin folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import baselines
from tidecast.plans import panel as panel_sql
from tidecast.sources import shipments
from tidecast.sources.tables import read_table
from tidecast.spec import FoldSpec, SeriesSpec

TOTAL = SeriesSpec(id_cols=(), date_col="date", target_col="sales")

BACKTEST_COLUMNS = ("model", "MAE", "RMSE", "MAPE", "SMAPE", "fold_start", "fold_end")
SERIES_BACKTEST_COLUMNS = ("id", "model", "fold", "MAE", "RMSE", "MAPE", "SMAPE",
                           "fold_start", "fold_end")


def total_backtest(daily: DataFrame, folds: FoldSpec = FoldSpec()) -> DataFrame:
    """Baseline backtest of one daily series (``date, sales``), one row per (model, fold)."""
    res = baselines.backtest(daily, TOTAL, folds)
    return res.orderBy("fold", "model").select(*BACKTEST_COLUMNS)


def shipments_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline backtest of total shipped quantity per ship date from order lines."""
    daily = shipments.daily_shipped(read_table(spark, data_dir, "lineitem"))
    return total_backtest(daily)


def shipments_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-filled daily panel by part type and supplier region."""
    return shipments.shipments_panel(*(read_table(spark, data_dir, t)
                                       for t in ("lineitem", "part", "supplier", "nation")))


def shipments_series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series baseline backtest on the dense shipments panel."""
    panel = shipments_panel(spark, data_dir)
    return baselines.backtest(panel, SeriesSpec()).select(*SERIES_BACKTEST_COLUMNS)


# --- DuckDB statements of what the shipments jobs return ------------------------------

SHIPMENTS_PANEL_CTE = """
sold AS (
  SELECT coalesce(p_type, '') AS item_id, n_regionkey AS region, CAST(l_shipdate AS DATE) AS date,
         CAST(sum(l_quantity) AS BIGINT) AS sales
  FROM lineitem
  JOIN part ON p_partkey = l_partkey
  JOIN supplier ON s_suppkey = l_suppkey
  JOIN nation ON n_nationkey = s_nationkey
  WHERE l_shipdate IS NOT NULL
  GROUP BY 1, 2, 3
),
days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM sold
),
shipments AS (
  SELECT g.item_id || '_' || g.region AS id, g.item_id, 'S' || g.region AS store_id,
         ['CA', 'TX', 'WI', 'NY', 'WA'][g.region + 1] AS state_id, days.date,
         CAST(coalesce(s.sales, 0) AS BIGINT) AS sales
  FROM (SELECT DISTINCT item_id, region FROM sold) g
  CROSS JOIN days
  LEFT JOIN sold s ON s.item_id = g.item_id AND s.region = g.region AND s.date = days.date
)
"""

SHIPMENTS_PANEL_SQL = "WITH " + SHIPMENTS_PANEL_CTE + "SELECT * FROM shipments"

SHIPMENTS_SERIES_BACKTEST_SQL = "WITH " + SHIPMENTS_PANEL_CTE + """,
dated AS (SELECT id, date, sales FROM shipments),
""" + panel_sql.FOLDS_CTE + "," + panel_sql.BACKTEST_STEPS_CTE + """
SELECT id, model, CAST(fold AS INTEGER) AS fold, """ + panel_sql.METRIC_COLUMNS + """,
       fold_start, fold_end
FROM steps GROUP BY id, model, fold, fold_start, fold_end
"""

SHIPMENTS_DAILY_BACKTEST_SQL = """
WITH dated AS (
  SELECT 'total' AS id, CAST(l_shipdate AS DATE) AS date, sum(l_quantity) AS sales
  FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 2
),
""" + panel_sql.FOLDS_CTE + "," + panel_sql.BACKTEST_STEPS_CTE + """
SELECT model, """ + panel_sql.METRIC_COLUMNS + """, fold_start, fold_end
FROM steps GROUP BY model, fold, fold_start, fold_end
"""
