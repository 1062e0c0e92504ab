"""Demand series derived from the shared order-line tables.

Shipped quantity is a ready-made, exactly checkable demand signal: its daily total is
a single long series and, broken down by part type and supplier region, it forms a
dense panel of a few dozen series with frequent zero days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# State code given to supplier regions 0..4 in the shipments panel.
REGION_STATES = ["CA", "TX", "WI", "NY", "WA"]



def ship_date(lineitem: DataFrame) -> DataFrame:
    return lineitem.withColumn("date", F.to_date("l_shipdate"))


def daily_shipped(lineitem: DataFrame) -> DataFrame:
    """``date, sales``: total ``l_quantity`` per ship date; days without lines absent."""
    return (ship_date(lineitem).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.sum("l_quantity").alias("sales")))


def shipments_panel(lineitem: DataFrame, part: DataFrame, supplier: DataFrame,
                    nation: DataFrame) -> DataFrame:
    """Dense zero-filled daily panel of shipped quantity by part type and supplier region.

    The quantity is pre-aggregated per (part, supplier, day) before the dimension
    joins, so the fact table is reduced before anything is joined or shuffled twice.
    Dimensions are broadcast only within a checked row bound.
    """
    facts = (ship_date(lineitem).where(F.col("date").isNotNull())
             .groupBy("l_partkey", "l_suppkey", "date")
             .agg(F.sum("l_quantity").alias("qty")))
    nations = nation.select("n_nationkey", "n_regionkey")
    sup_region = (supplier.join(nations,
                                supplier.s_nationkey == nation.n_nationkey)
                  .select("s_suppkey", F.col("n_regionkey").alias("region")))
    # A part without a type counts as one of the empty type.
    types = part.select("p_partkey", F.coalesce("p_type", F.lit("")).alias("p_type"))
    sold = (facts
            .join(types,
                  F.col("l_partkey") == F.col("p_partkey"))
            .join(sup_region,
                  F.col("l_suppkey") == F.col("s_suppkey"))
            .groupBy(F.col("p_type").alias("item_id"), "region", "date")
            .agg(F.sum("qty").cast("bigint").alias("sales")))
    # Every pair gets the whole day axis from the global first to last ship date; the
    # bounds are scalar subqueries, so the grid is generated per pair without a join.
    lo = sold.select(F.min("date")).scalar()
    hi = sold.select(F.max("date")).scalar()
    grid = (sold.select("item_id", "region").distinct()
            .select("item_id", "region", F.explode(F.sequence(lo, hi)).alias("date")))
    states = F.array(*[F.lit(s) for s in REGION_STATES])
    joined = grid.join(sold, ["item_id", "region", "date"], "left")
    item, region = F.col("item_id"), F.col("region")
    return joined.select(
        F.concat(item, F.lit("_"), region.cast("string")).alias("id"),
        item,
        F.concat(F.lit("S"), region.cast("string")).alias("store_id"),
        F.try_element_at(states, region + 1).alias("state_id"),
        "date",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))
