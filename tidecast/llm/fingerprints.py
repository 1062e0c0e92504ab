"""Document fingerprints: one-permutation MinHash with low-order bits, in SQL functions.

Each word shingle is hashed once; the first bits of the hash name a bin, and a bin keeps its
smallest hash. Empty bins borrow from others in a fixed probing order of their own, so two
texts that fill the same bins borrow alike. Of every bin eight low-order bits are stored.
The likeness of two fingerprints is the share of equal bins, corrected for those that agree
by chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.llm.expressions import least_per_bin, let, shingle_hashes

BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
SHINGLE_WORDS = 5
_SPACES = r"[\x20\x09-\x0D]+"
_PER_LONG = 64 // STORED_BITS
_ONES = 0x0101010101010101


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 16 longs.

    Equal texts have equal fingerprints. Null and empty texts share one; a text with fewer
    than five words is one shingle.
    """
    hashes = F.sort_array(shingle_hashes(text, _SPACES, SHINGLE_WORDS))
    least = let(hashes, lambda h: least_per_bin(h, BIN_BITS))
    by_bin = let(least, lambda m: F.map_from_arrays(
        F.transform(m, lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS).cast("int")), m))
    sparse = let(by_bin, lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
            F.try_element_at(m, b).bitwiseAND(F.lit((1 << STORED_BITS) - 1)), F.lit(-1))))
    return let(let(sparse, _densify), _pack)


def _densify(bins: Column) -> Column:
    """Fill each empty bin from the first full one in its probing order.

    Bin i looks at start(i) + r * stride(i) in round r. Strides are odd and the number of
    bins is a power of two, so each order visits every bin.
    """
    start = F.array(*(F.lit((i * 2654435761 >> 9) % BINS) for i in range(BINS)))
    stride = F.array(*(F.lit((i * 2246822519 >> 11) % BINS | 1) for i in range(BINS)))

    def probe(held: Column, turn: Column) -> Column:
        place = lambda i: (F.get(start, i) + turn * F.get(stride, i)).bitwiseAND(F.lit(BINS - 1))
        return F.when(F.array_contains(held, F.lit(-1).cast("bigint")), F.transform(
            held, lambda v, i: F.when(v < 0, F.get(bins, place(i))).otherwise(v))).otherwise(held)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), bins, probe)


def _pack(bins: Column) -> Column:
    def join(at: Column) -> Column:
        packed = F.get(bins, at * _PER_LONG)
        for k in range(1, _PER_LONG):
            packed = packed.bitwiseOR(F.shiftleft(F.get(bins, at * _PER_LONG + k), STORED_BITS * k))
        return packed

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), join)


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the texts of two fingerprints."""
    def differing(a: Column, b: Column) -> Column:
        return let(a.bitwiseXOR(b), lambda x: let(
            x.bitwiseOR(F.shiftrightunsigned(x, 4)), lambda y: let(
                y.bitwiseOR(F.shiftrightunsigned(y, 2)), lambda z: F.bit_count(
                    z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseAND(F.lit(_ONES))))))

    unlike = F.aggregate(F.zip_with(left, right, differing), F.lit(0), lambda s, n: s + n)
    chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))
