"""Column expressions on arrays, shared by the operators that need no Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_share(value: Column, share: float) -> Column:
    """True for about ``share`` of all distinct values, chosen by their hash, however many.

    The hash has 64 bits, so that even a tiny share of very many rows is not rounded to none.
    """
    highest = min(2 ** 63 - 1, int(max(0.0, share) * 2 ** 64) - 2 ** 63)
    return F.xxhash64(value) <= F.lit(highest)


def shingle_hashes(text: Column, separators: str, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words of a lower-cased text, in order.

    A text with fewer words has one hash, that of the words it has. Null counts as empty.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))))


def least_per_bin(hashes: Column, bits: int) -> Column:
    """Of sorted hashes the smallest of each bin that their first ``bits`` bits name."""
    def leads(value: Column, at: Column) -> Column:
        return (at == 0) | (F.shiftrightunsigned(value, 64 - bits)
                            != F.shiftrightunsigned(F.get(hashes, at - 1), 64 - bits))

    return F.filter(hashes, leads)
