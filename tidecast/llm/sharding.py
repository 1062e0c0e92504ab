"""Stable assignment of documents to shards by jump consistent hashing.

The shard depends on the key and the number of shards alone. When a shard is appended, only
the rows that the new shard takes move; no table of ranges has to be kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.words import mix
from tidecast.operators.ordering import with_global_position

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards - 1`` of each 64-bit key."""
    state = mix(keys.astype(np.int64).view(np.uint64))
    shard = np.zeros(len(state), np.int64)
    open_rows, jump = np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(open_rows):
        shard[open_rows] = jump[open_rows]
        state[open_rows] = state[open_rows] * _STEP + np.uint64(1)
        draw = (state[open_rows] >> np.uint64(33)).astype(np.float64) + 1
        jump[open_rows] = ((shard[open_rows] + 1) * (2.0**31 / draw)).astype(np.int64)
        open_rows = open_rows[jump[open_rows] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of an integer key."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return place(key.cast("bigint"))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, size, text_crc32, shard, slot, grown_shard)``, one per document.

    ``size`` is the text's UTF-8 length (0 for null) plus 16 bytes for the key and length
    fields. ``slot`` numbers a shard's rows from 0 in id order, ``grown_shard`` is the
    shard after one more is appended. Ids must be non-null integers; repeated ids get
    slots of their own. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumns({"shard": shard_of(F.col("id"), shards),
                             "grown_shard": shard_of(F.col("id"), shards + 1)})
    placed = with_global_position(rows, [F.col("shard"), F.col("id"), F.col("text_crc32")], "pos")
    # One row per shard.
    first = placed.groupBy("shard").agg(F.min("pos").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("pos") - F.col("first")).alias("slot"), "grown_shard")
