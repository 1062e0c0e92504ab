"""A fixed-size filter that keeps rows out of a shuffle when they cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_MAP_BITS = 32_768           # what one bitmap of Spark's bitmap functions holds


def with_possible_member(df: DataFrame, id_col: str, members: DataFrame, member_col: str,
                         name: str) -> DataFrame:
    """``df`` plus ``name``: false where ``id_col`` is certainly not among ``members``.

    The ids are hashed into a bitmap of 8 MB, whatever their number, which is broadcast. Of
    very many ids it lets more others pass, so a join must follow, but never loses one.
    """
    def position(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(BITS))

    maps = (members.select(position(member_col).alias("at"))
            .groupBy(F.floor(F.col("at") / _MAP_BITS).alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("at") % _MAP_BITS).alias("_bits")))
    place = (position(id_col) % _MAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.getbit(byte.cast("int"), place % 8)
    joined = df.join(F.broadcast(maps), F.floor(position(id_col) / _MAP_BITS) == F.col("_map"),
                     "left")
    return joined.select(*df.columns, (F.coalesce(bit, F.lit(0)) == 1).alias(name))
