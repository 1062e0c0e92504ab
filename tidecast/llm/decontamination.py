"""Search of training documents for benchmark passages, tolerant of changed words.

Spaced seeds are fixed masks that look at some word positions and ignore the others, so a
passage with substituted words still shares a seed. Seed hashes of benchmark and documents
are matched. Each match tells how a benchmark text lies beside a document, and all words that
then stand side by side are compared.

The benchmark is searched for in blocks of bounded size, each held in memory by every task,
so documents are never shuffled; a larger benchmark takes more passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.words import chunks, mix, multipliers, word_codes

# Wherever a fifth of the words of 13 or more in a row has changed, one of these still fits.
MASKS = ("1111111", "111010111", "11101001011", "1101001000111", "1100100011011", "10011110101")
SHORTEST = 5          # shorter benchmark texts are only recognised as whole documents
PASSAGE_WORDS = 13    # of a longer one, so many words in a row must be found
SIMILARITY = 0.8
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, <item_col>, start, length, matches)``: benchmark passages in documents.

    For each document and benchmark item that overlap, the longest overlap: ``length``
    words from word ``start`` of the document, ``matches`` of them equal (ASCII letters
    lower-cased), at least 80 %. An overlap has 13 words or covers the whole item, and else
    begins and ends with an equal word; items under five words have to be the whole document.
    Null texts are ignored. Repeated rows repeat their results.
    Other columns are ignored. Without documents or items there are no rows.
    """
    kind = dict(benchmark.dtypes)[item_col]
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [texts.mapInPandas(_searcher(index),
                               f"id bigint, item {kind}, start int, length int, matches int")
             for index in seed_indexes(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                               item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of a benchmark text, unchanged."""
    def clean(index: SeedIndex) -> Column:
        @F.pandas_udf("boolean")
        def check(texts: pd.Series) -> pd.Series:
            free = np.ones(len(texts), bool)
            before = 0
            for part in chunks(texts.to_frame("text")):
                free[[before + row for row, _ in index.search(part["text"].tolist())]] = False
                before += len(part)
            return pd.Series(free)

        return check(F.col(text_col))

    for index in seed_indexes(benchmark, item_text_col, item_text_col):
        docs = docs.where(clean(index))
    return docs


def seed_indexes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[SeedIndex]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, at least one."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield SeedIndex([r["item"] for r in part], [r["text"] for r in part])


class SeedIndex:
    """Seed hashes of a block of benchmark texts, with the places they come from."""

    def __init__(self, items: list, texts: list[str]):
        self.items = items
        self.codes, self.starts = word_codes(texts, lower=True)
        sizes = np.diff(self.starts)
        owner = np.repeat(np.arange(len(items)), sizes)
        self.seeds = []
        for mask in MASKS:
            at = np.arange(max(0, len(self.codes) - len(mask) + 1))
            inside = owner[at] == owner[at + len(mask) - 1]
            self._add(mask, at[inside & (sizes[owner[at]] >= PASSAGE_WORDS)])
        for size in range(SHORTEST, PASSAGE_WORDS):
            for mask in whole_masks(size):
                self._add(mask, self.starts[:-1][sizes == size])
        self.owner = owner
        self.tiny: dict[bytes, list[int]] = {}
        for item in np.flatnonzero((sizes > 0) & (sizes < SHORTEST)).tolist():
            text = self.codes[self.starts[item]:self.starts[item + 1]]
            self.tiny.setdefault(text.tobytes(), []).append(item)

    def _add(self, mask: str, at: np.ndarray) -> None:
        if len(at):
            hashes = seed_hashes(self.codes, mask)[at]
            order = np.argsort(hashes, kind="stable")
            hashes, at = hashes[order], at[order]
            shift = np.uint64(64 - min(_FILTER_BITS, len(at).bit_length() + 8))
            quick = np.zeros(1 << (64 - int(shift)), bool)
            quick[hashes >> shift] = True
            self.seeds.append((mask, hashes, at, quick, shift))

    def hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in ``codes`` and in the benchmark that share a seed."""
        for mask, hashes, at, quick, shift in self.seeds:
            own = seed_hashes(codes, mask)
            maybe = np.flatnonzero(quick[own >> shift])
            low = np.searchsorted(hashes, own[maybe], side="left")
            count = np.searchsorted(hashes, own[maybe], side="right") - low
            before = count.cumsum() - count
            step = np.arange(count.sum()) - np.repeat(before, count)
            yield np.repeat(maybe, count), at[np.repeat(low, count) + step]

    def search(self, texts: list[str | None]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """By text and item number the longest overlap: first word, length, equal words."""
        codes, starts = word_codes(texts, lower=True)
        sizes, best = np.diff(starts), {}
        for one in np.flatnonzero((sizes > 0) & (sizes < SHORTEST)).tolist() if self.tiny else ():
            size = int(sizes[one])
            for item in self.tiny.get(codes[starts[one]:starts[one + 1]].tobytes(), ()):
                best[one, item] = (size, size, 0)
        for one, item, at, item_at in zip(*self.diagonals(codes, starts)):
            text = self.codes[self.starts[item]:self.starts[item + 1]]
            size = min(starts[one + 1] - at, self.starts[item + 1] - item_at)
            equal = codes[at:at + size] == self.codes[item_at:item_at + size]
            least = min(PASSAGE_WORDS, len(text))
            if np.count_nonzero(equal) < SIMILARITY * least:
                continue
            begin, length, same = overlap(equal, size == len(text))
            if length >= least:
                found = (length, same, int(starts[one] - at) - begin)
                best[one, item] = max(best.get((one, item), found), found)
        return {key: (-begin, length, equal) for key, (length, equal, begin) in best.items()}

    def diagonals(self, codes: np.ndarray, starts: np.ndarray) -> tuple[list[int], ...]:
        """Each way to lay an item beside a text so that they share a seed, once.

        Lists of the text, the item, and the places in ``codes`` and in the benchmark where
        the words they have side by side begin.
        """
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        width = max(1, len(self.codes))
        keys = [np.empty(0, np.int64)]
        for at, item_at in self.hits(codes):
            back = np.minimum(at - starts[row[at]], item_at - self.starts[self.owner[item_at]])
            keys.append(np.unique((at - back) * width + item_at - back))
        at, item_at = np.divmod(np.unique(np.concatenate(keys)), width)
        return row[at].tolist(), self.owner[item_at].tolist(), at.tolist(), item_at.tolist()


def whole_masks(size: int) -> list[str]:
    """Masks over a text of ``size`` words, one of which misses all words that may differ."""
    changes = size - math.ceil(round(SIMILARITY * size, 9))
    parts = changes + 2
    return ["".join("0" if place % parts in skipped else "1" for place in range(size))
            for skipped in combinations(range(parts), changes)]


def seed_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the positions that ``mask`` selects, from every word on."""
    count = len(codes) - len(mask) + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, len(mask), np.uint64)
    for place, factor in zip((i for i, bit in enumerate(mask) if bit == "1"),
                             multipliers(len(mask), seed=4)):
        total += codes[place:place + count] * factor
    return mix(total)


def overlap(equal: np.ndarray, whole: bool) -> tuple[int, int, int]:
    """Longest run of words of which ``SIMILARITY`` are equal: its start, length, equal words.

    It begins and ends with an equal word, unless it is the ``whole`` item.
    """
    total = int(np.count_nonzero(equal))
    if whole and total >= SIMILARITY * len(equal):
        return 0, len(equal), total
    places = np.flatnonzero(equal)
    if not total:
        return 0, 0, 0
    # A run is similar enough if the gains of its words do not sum up to less than nothing.
    loss = round(SIMILARITY / (1 - SIMILARITY))
    before = np.arange(total) - loss * (places - np.arange(total))
    first = np.searchsorted(-np.minimum.accumulate(before), -(before + 1))
    lengths = places + 1 - places[first]
    last = int(lengths.argmax())
    return int(places[first[last]]), int(lengths[last]), last - int(first[last]) + 1


def _searcher(index: SeedIndex):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                ids = part["id"].to_numpy()
                rows = [(ids[row], index.items[item], *found) for (row, item), found
                        in index.search(part["text"].tolist()).items()]
                if rows:
                    yield pd.DataFrame(rows, columns=["id", "item", "start", "length", "matches"])

    return search
