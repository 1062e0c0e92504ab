"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import discard, materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)``: every node of ``edges`` and the smallest node it reaches.

    Large-star and small-star steps alternate until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node around it. The
    number of steps grows with the logarithm of the longest path. A step keeps at most as
    many edges as it had, and neighbour lists are never gathered: minima are aggregated
    map-side and joined back. Each step is a table in the shared folder; the one before
    is removed. Null ends and self-links are ignored; no edges give no rows.
    """
    pairs = edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    pairs = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull()
                        & (F.col("high") != F.col("low"))).distinct()
    current, path = materialize(pairs)
    state = _fingerprint(current)
    while state[0]:
        after, new_path = materialize(_small_star(_large_star(current)))
        discard(path)
        new_state = _fingerprint(after)
        current, path = after, new_path
        if new_state == state:
            break
        state = new_state
    roots = current.select("low").distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("low", "low"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("low", "high")).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.min("near").alias("lowest"))
    return (both.where("near > node").join(lowest, "node")
            .select(F.col("near").alias("high"), F.least("node", "lowest").alias("low"))
            .distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = (pairs.join(lowest, "high").where("low != lowest")
             .select(F.col("low").alias("high"), F.col("lowest").alias("low")))
    return moved.union(lowest).distinct()
