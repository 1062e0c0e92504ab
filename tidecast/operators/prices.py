"""Price features: the exported daily price series and weekly shelf prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions import calendar as C
from tidecast.functions import windows as Wf
from tidecast.session import spread
from tidecast.spec import SeriesSpec

EXPORT = SeriesSpec(id_cols=("file",), date_col="date", target_col="sales")

PRICE_FEATURES = ("lag_7", "lag_14", "lag_28", "roll_7", "roll_28", "roll_56", "sell_price",
                  "price_diff_7", "day_of_week", "month", "is_weekend")
BASIC_FEATURES = ("lag_7", "roll_7", "sell_price")
LINEAR_FEATURES = ("lag_7", "roll_7", "sell_price", "day_of_week", "is_weekend")


def with_price_diff(df: DataFrame, spec: SeriesSpec = EXPORT, price: str = "sell_price",
                    rows_back: int = 7) -> DataFrame:
    """``price_diff_7``: price change against the row ``rows_back`` rows earlier."""
    w = Wf.series_window(list(spec.id_cols), spec.date_col)
    return df.withColumn(f"price_diff_{rows_back}", Wf.diff(price, rows_back, w))


def export_features(parsed: DataFrame, spec: SeriesSpec = EXPORT) -> DataFrame:
    """All price-export features per file by date (incomplete rows kept)."""
    w = Wf.series_window(list(spec.id_cols), spec.date_col)
    y = spec.target_col
    return parsed.select(
        *parsed.columns,
        Wf.lag(y, 14, w).alias("lag_14"),
        Wf.lag(y, 28, w).alias("lag_28"),
        Wf.rolling_mean_inclusive(y, 28, w).alias("roll_28"),
        Wf.rolling_mean_inclusive(y, 56, w).alias("roll_56"),
        Wf.diff("sell_price", 7, w).alias("price_diff_7"),
        C.dow(spec.date_col).alias("day_of_week"),
        C.month(spec.date_col).alias("month"),
        C.is_weekend(spec.date_col).alias("is_weekend"),
    )


def price_matrix(parsed: DataFrame) -> DataFrame:
    """The 11-feature price matrix; rows with any NULL dropped."""
    feats = export_features(parsed)
    return feats.dropna(how="any").select("file", "date", "sales", *PRICE_FEATURES)


def attach_weekly_prices(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily panel rows with the week's shelf price and its change against 7 rows back.

    Repeated price rows collapse to the largest non-null price per (store, item, week),
    so no panel row is multiplied. Instead of joining on (store, item, week) and then
    re-partitioning by series for the price change (two shuffles of the panel), the
    weekly prices are keyed by series id and unioned with the panel rows: one
    partitioning on ``id`` serves both the per-(id, week) price lookup and the
    per-series window.
    """
    weekly = (prices.where(F.col("sell_price").isNotNull() & F.col("wm_yr_wk").isNotNull())
              .groupBy("store_id", "item_id", "wm_yr_wk")
              .agg(F.max("sell_price").alias("sell_price")))
    rows = panel.where(F.col("date").isNotNull()).select(
        "id", "store_id", "item_id", "date", "wm_yr_wk", "sales")
    ids = rows.select("id", "store_id", "item_id").distinct()
    # Prices and series both grow with the shops: neither fits into every task.
    by_id = weekly.join(ids.hint("merge"), ["store_id", "item_id"])
    both = rows.select("id", "date", "wm_yr_wk", "sales",
                       F.lit(None).cast("double").alias("sell_price"),
                       F.lit(False).alias("_price_row")).unionByName(
        by_id.select("id", F.lit(None).cast("date").alias("date"), "wm_yr_wk",
                     F.lit(None).cast(rows.schema["sales"].dataType).alias("sales"),
                     F.col("sell_price").cast("double"), F.lit(True).alias("_price_row")))
    # Partition on ``id`` alone: it clusters both the (id, week) and the id windows.
    both = spread(both, "id")
    week = Window.partitionBy("id", "wm_yr_wk")
    priced = both.withColumn("sell_price", F.max("sell_price").over(week)) \
        .where(~F.col("_price_row"))
    w = Wf.series_window(["id"], "date")
    return priced.select("id", "date", "wm_yr_wk", "sales", "sell_price",
                         Wf.diff("sell_price", 7, w).alias("price_diff_7"))


def price_periods(priced: DataFrame) -> DataFrame:
    """Each stretch of an unchanged shelf price per series, and what it sold.

    ``priced`` has ``id, date, sales, sell_price``; rows without a price are left out and end no
    period. ``price_change`` and ``sales_change`` compare the price and the mean daily sales with
    the period before, as shares; null if there is none, or if either value is missing or the
    earlier one 0. Series are shuffled once; periods are summed up where their rows lie.
    """
    by_date = Window.partitionBy("id").orderBy("date")
    rows = priced.where(F.col("sell_price").isNotNull())
    same = F.lag("sell_price").over(by_date) == F.col("sell_price")
    marked = rows.select("id", "date", "sales", "sell_price",
                         F.when(same, 0).otherwise(1).alias("new"))
    periods = marked.withColumn("period", F.sum("new").over(by_date).cast("int")).groupBy(
        "id", "period").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("sell_price").alias("sell_price"), F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("units"), F.avg("sales").alias("mean_sales"))
    by_period = Window.partitionBy("id").orderBy("period")

    def change(name: str) -> Column:
        return (F.try_divide(F.col(name), F.lag(name).over(by_period)) - 1.0)

    return periods.select("*", change("sell_price").alias("price_change"),
                          change("mean_sales").alias("sales_change"))
