"""Jobs over the point-of-sale feed: validation, daily totals, backtests, lateness."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions import calendar as C
from tidecast.plans import panel as panel_sql
from tidecast.operators import baselines, features, splits
from tidecast.session import cut_lineage, output_dir
from tidecast.sinks import writers
from tidecast.sources import pos_feed
from tidecast.spec import FoldSpec, SeriesSpec

TOTAL = SeriesSpec(id_cols=(), date_col="date", target_col="sales")


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_feed.read_pos_feed(spark, os.path.join(data_dir, "pos_sales.parquet"))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_feed.valid_lines(load_raw(spark, data_dir))


def load_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_feed.daily_units(load_lines(spark, data_dir))


def validate_pos_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid lines; invalid lines go to a quarantine table with a reason.

    Writes ``quarantine/`` and ``counts/`` (valid and quarantined line counts) under
    ``out_dir`` and returns the valid lines.
    """
    raw = load_raw(spark, data_dir)
    out = out_dir or output_dir(spark, "pos_validation")
    # Copies share a line_id and all values, so one deduplicated, tagged pass feeds the
    # quarantine, the counts and the valid lines; it is materialized once.
    tagged = cut_lineage(pos_feed.tagged_lines(raw))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        *pos_feed.VALID_COLUMNS, "reason")
    quarantine.write.parquet(os.path.join(out, "quarantine"))
    counts = tagged.agg(F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines"))
    counts.write.json(os.path.join(out, "counts"))
    return pos_feed.typed_valid(tagged)


def daily_total(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units per sale date (optionally per store and/or item) over valid lines."""
    return pos_feed.daily_units(load_lines(spark, data_dir), keys)


def backtest_baselines(spark: SparkSession, data_dir: str, settings: dict | None = None,
                       report_dir: str | None = None) -> DataFrame:
    """Baseline backtest of total daily units; writes the fold and summary reports."""
    from tidecast.plans.settings import BacktestSettings
    cfg = BacktestSettings.from_mapping(settings or {})
    daily = daily_total(spark, data_dir).withColumnsRenamed(
        {"date": cfg.date_col, "sales": cfg.target_col})
    spec = SeriesSpec((), cfg.date_col, cfg.target_col)
    # Tiny (one row per model and fold): materialized once, then reported twice.
    res = cut_lineage(baselines.backtest(daily, spec, cfg.folds))
    out = report_dir or output_dir(spark, "baseline_backtest")
    table = res.select("model", "MAE", "RMSE", "MAPE", "SMAPE", "fold_start", "fold_end")
    writers.write_report(res.select("fold", *table.columns), os.path.join(out, "folds"),
                         ["fold", "model"])
    writers.write_report(baselines.summarize_backtest(res), os.path.join(out, "summary"),
                         ["RMSE", "model"])
    return table.orderBy("fold_end", "model")


def backtest_per_store(spark: SparkSession, data_dir: str,
                       folds: FoldSpec = FoldSpec()) -> DataFrame:
    """Baseline backtest of daily units per store: one series per store, all in one plan."""
    daily = daily_total(spark, data_dir, ("store_id",))
    res = baselines.backtest(daily, SeriesSpec(("store_id",), "date", "sales"), folds)
    return res.select("store_id", "model", F.col("fold").cast("int").alias("fold"), "MAE",
                      "RMSE", "MAPE", "SMAPE", "fold_start", "fold_end")


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    res = baselines.backtest(daily_total(spark, data_dir), TOTAL, FoldSpec())
    return baselines.summarize_backtest(res)


def expanding_kfold(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return splits.expanding_kfold(daily_total(spark, data_dir), k, TOTAL)


UNIVARIATE = ["lag_1", "lag_7", "lag_14", "lag_28", "roll_mean_7", "roll_std_7",
              "roll_mean_14", "roll_std_14", "roll_mean_28", "roll_std_28", "dow", "dom", "month"]


def univariate_features(daily: DataFrame) -> DataFrame:
    """The 13-feature matrix of one daily series; incomplete rows dropped."""
    feats = features.window_features(daily, TOTAL).select(
        "date", "sales", "lag_1", "lag_7", "lag_14", "lag_28",
        *[F.col(f"roll_{w}").alias(f"roll_mean_{w}") for w in (7, 14, 28)],
        *[F.col(f"roll_std_{w}") for w in (7, 14, 28)],
        C.dow("date").alias("dow"), C.dom("date").alias("dom"), C.month("date").alias("month"))
    return features.drop_incomplete(feats).select("date", "sales", *UNIVARIATE)


def features_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    return univariate_features(daily_total(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the sale date lines arrive, per sale date."""
    lines = load_lines(spark, data_dir)
    arrival = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    lag = F.datediff(arrival, F.col("date"))
    lagged = lines.select("date", lag.alias("lag_days"))
    d = F.col("lag_days")
    return lagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(d <= 0).alias("same_day"),
        F.count_if(d == 1).alias("late_1"),
        F.count_if((d >= 2) & (d <= 7)).alias("late_2_7"),
        F.count_if(d >= 8).alias("late_8_plus"),
        F.max(d).cast("int").alias("max_lag_days"))


def approx_distinct_items(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items per store and month (HyperLogLog++), exact line counts."""
    lines = load_lines(spark, data_dir)
    return (lines.groupBy("store_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.approx_count_distinct("item_id", rsd).alias("items"),
                 F.count(F.lit(1)).alias("lines")))


def screen_bulk_lines(spark: SparkSession, data_dir: str, factor: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """Daily totals with and without lines of implausibly large quantity.

    A line is held back if its size is more than ``factor`` times its item's usual size. The
    kept lines are written below ``out_dir`` as the table ``kept``, the others, with their usual
    size, as ``held`` for review.
    """
    out = out_dir or output_dir(spark, "screen_bulk_lines")
    sized = pos_feed.with_usual_size(load_lines(spark, data_dir))
    lines = cut_lineage(sized.withColumn("held", F.abs("sales") > factor * F.col("usual_size")))
    lines.where("not held").drop("held", "usual_size").write.parquet(os.path.join(out, "kept"))
    lines.where("held").drop("held").write.parquet(os.path.join(out, "held"))

    def units(counted) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("sales"))), F.lit(0))

    return lines.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("units"),
        F.count_if("held").alias("held_lines"), units(F.col("held")).alias("held_units"),
        units(~F.col("held")).alias("clean_units"))


# --- DuckDB statements of what the point-of-sale jobs return --------------------------

# Valid lines: trimmed date text that is a real YYYY-MM-DD date, quantity present,
# identifiers trimmed and upper-cased, one row per line_id (copies are identical).
VALID_LINES_CTE = r"""
trimmed AS (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS date_text FROM pos_sales),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS sale_date
  FROM trimmed
),
lines AS (
  SELECT DISTINCT line_id, sale_date AS date, upper(trim(store_id)) AS store_id,
         upper(trim(item_id)) AS item_id, sales, till_no, recorded_at
  FROM parsed WHERE sale_date IS NOT NULL AND sales IS NOT NULL
),
daily AS (SELECT date, CAST(sum(sales) AS BIGINT) AS sales FROM lines GROUP BY date)
"""

VALIDATE_POS_FEED_SQL = "WITH " + VALID_LINES_CTE + "SELECT * FROM lines"

DAILY_TOTAL_SQL = "WITH " + VALID_LINES_CTE + "SELECT date, sales FROM daily"

_TOTAL_BACKTEST = "WITH " + VALID_LINES_CTE + """,
dated AS (SELECT 'total' AS id, date, sales FROM daily),
ranked AS (
  SELECT id, date, sales, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n
  FROM dated
),
folded AS (
  SELECT r.*, f.fold, r.n - (5 - f.fold) * 28 AS t
  FROM ranked r, (SELECT unnest(range(1, 5)) AS fold) f
  WHERE r.n - (5 - f.fold) * 28 >= 1
),
"""

BACKTEST_BASELINES_SQL = _TOTAL_BACKTEST + panel_sql.BACKTEST_STEPS_CTE + """,
scored AS (
  SELECT model, fold, """ + panel_sql.METRIC_COLUMNS + """, fold_start, fold_end
  FROM steps GROUP BY model, fold, fold_start, fold_end
)
SELECT model, MAE, RMSE, MAPE, SMAPE, fold_start, fold_end FROM scored
"""

BACKTEST_SUMMARY_SQL = _TOTAL_BACKTEST + panel_sql.BACKTEST_STEPS_CTE + """,
scored AS (
  SELECT model, fold, """ + panel_sql.METRIC_COLUMNS + """
  FROM steps GROUP BY model, fold
)
SELECT model, avg(MAE) AS MAE, avg(RMSE) AS RMSE, avg(MAPE) AS MAPE, avg(SMAPE) AS SMAPE,
       CAST(count(*) AS INTEGER) AS folds
FROM scored GROUP BY model
"""

BACKTEST_PER_STORE_SQL = "WITH " + VALID_LINES_CTE + """,
dated AS (SELECT store_id AS id, date, CAST(sum(sales) AS BIGINT) AS sales
          FROM lines GROUP BY store_id, date),
""" + panel_sql.FOLDS_CTE + "," + panel_sql.BACKTEST_STEPS_CTE + """
SELECT id AS store_id, model, CAST(fold AS INTEGER) AS fold, """ + panel_sql.METRIC_COLUMNS + """,
       fold_start, fold_end
FROM steps GROUP BY id, model, fold, fold_start, fold_end
"""

LATE_LINES_REPORT_SQL = "WITH " + VALID_LINES_CTE + """,
lagged AS (
  SELECT date, date_diff('day', date, CAST(timezone('UTC', recorded_at) AS DATE)) AS lag_days
  FROM lines
)
SELECT date, count(*) AS lines, count(*) FILTER (WHERE lag_days <= 0) AS same_day,
       count(*) FILTER (WHERE lag_days = 1) AS late_1,
       count(*) FILTER (WHERE lag_days BETWEEN 2 AND 7) AS late_2_7,
       count(*) FILTER (WHERE lag_days >= 8) AS late_8_plus,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY date
"""

EXPANDING_KFOLD_SQL = "WITH " + VALID_LINES_CTE + """,
ranked AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n FROM daily
),
folded AS (
  SELECT r.*, f.fold, n // 5 AS size FROM ranked r, (SELECT unnest(range(1, 5)) AS fold) f
)
SELECT date, CAST(fold AS INTEGER) AS fold,
       CASE WHEN rn <= n - (5 - fold) * size THEN 'train' ELSE 'test' END AS role,
       CAST(rn AS INTEGER) AS pos
FROM folded WHERE size > 0 AND rn <= n - (4 - fold) * size
"""

FEATURES_UNIVARIATE_SQL = "WITH " + VALID_LINES_CTE + """,
w AS (
  SELECT date, sales,
    CAST(lag(sales, 1) OVER s AS DOUBLE) AS lag_1, CAST(lag(sales, 7) OVER s AS DOUBLE) AS lag_7,
    CAST(lag(sales, 14) OVER s AS DOUBLE) AS lag_14,
    CAST(lag(sales, 28) OVER s AS DOUBLE) AS lag_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS roll_mean_7,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END
         AS roll_std_7,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
         THEN avg(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END AS roll_mean_14,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) = 14
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) END
         AS roll_std_14,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
         THEN avg(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS roll_mean_28,
    CASE WHEN count(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) = 28
         THEN stddev_samp(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END
         AS roll_std_28,
    CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(dayofmonth(date) AS INTEGER) AS dom,
    CAST(month(date) AS INTEGER) AS month
  FROM daily WINDOW s AS (ORDER BY date)
)
SELECT * FROM w
WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_28 IS NOT NULL
  AND roll_mean_7 IS NOT NULL AND roll_std_7 IS NOT NULL AND roll_mean_14 IS NOT NULL
  AND roll_std_14 IS NOT NULL AND roll_mean_28 IS NOT NULL AND roll_std_28 IS NOT NULL
"""


def backtest_csv(spark: SparkSession, settings, report_dir: str | None = None) -> DataFrame:
    """Baseline backtest of a headed sales CSV named by ``settings`` (mapping or YAML path).

    With ``id_cols`` set, the target is summed over all ids per date first (days whose
    values are all missing sum to 0); without, the file must already be one series.
    Writes the fold table and the per-model summary as reports.
    """
    from tidecast.plans.settings import BacktestSettings
    from tidecast.sources.sales_csv import load_sales_csv
    cfg = (BacktestSettings.from_yaml(settings) if isinstance(settings, str)
           else BacktestSettings.from_mapping(settings))
    if not cfg.raw_path:
        raise ValueError("settings lack data.raw_path")
    df = load_sales_csv(spark, cfg.raw_path, cfg.date_col, cfg.target_col)
    y = F.col(cfg.target_col)
    if cfg.id_cols:
        series = (df.where(F.col(cfg.date_col).isNotNull()).groupBy(cfg.date_col)
                  .agg(F.coalesce(F.sum(y), F.lit(0.0)).alias(cfg.target_col)))
    else:
        series = df.select(cfg.date_col, cfg.target_col)
    spec = SeriesSpec((), cfg.date_col, cfg.target_col)
    res = cut_lineage(baselines.backtest(series, spec, cfg.folds))
    out = report_dir or output_dir(spark, "csv_backtest")
    table = res.select("model", "MAE", "RMSE", "MAPE", "SMAPE", "fold_start", "fold_end")
    writers.write_report(res.select("fold", *table.columns), os.path.join(out, "folds"),
                         ["fold", "model"])
    writers.write_report(baselines.summarize_backtest(res), os.path.join(out, "summary"),
                         ["RMSE", "model"])
    return table.orderBy("fold_end", "model")

SCREEN_BULK_LINES_SQL = "WITH " + VALID_LINES_CTE + """,
usual AS (
  SELECT item_id, greatest(1, quantile_disc(abs(sales), 0.5)) AS size FROM lines GROUP BY item_id
),
screened AS (
  SELECT l.date, l.sales, abs(l.sales) > 50 * u.size AS held FROM lines l JOIN usual u USING (item_id)
)
SELECT date, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS units,
       count(*) FILTER (WHERE held) AS held_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE held), 0) AS BIGINT) AS held_units,
       CAST(coalesce(sum(sales) FILTER (WHERE NOT held), 0) AS BIGINT) AS clean_units
FROM screened GROUP BY date
"""
