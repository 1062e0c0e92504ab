"""Removal of word passages that also occur in an earlier document.

Every run of ``window`` consecutive words has a Rabin-Karp hash. Windows that also start in
a document with a smaller id are removed, word by word, so overlapping windows merge into
maximal intervals.

Hashes of all windows of a corpus outweigh its text, so they are counted in two steps that
lose none. Each window is first reduced to its anchor, the smallest hash among the short
word runs inside it. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so there are few. Only windows whose anchor occurs in several documents are
then counted by their own hash. Copies of a whole text are settled by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.membership import with_possible_member
from tidecast.llm.words import chunks, gram_codes, word_codes
from tidecast.session import cut_lineage

ANCHOR_SHARE = 0.3


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, n_words, n_removed, kept_text)``, one per document.

    Words are runs of characters other than ASCII white space, compared unchanged. A word
    goes if a window covering it also starts in a document with a smaller id; windows are
    judged on the given texts. ``kept_text`` joins the other words by one space. Texts
    shorter than a window keep all words; a null text has none and gives an empty text.
    Ids must be unique integers; other columns are ignored. An empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchored = cut_lineage(texts.mapInPandas(
        _anchors(window), "id bigint, digest binary, anchors array<bigint>"))
    earliest = anchored.groupBy("digest").agg(F.min("id").alias("first"))
    known = anchored.join(earliest, "digest")
    copies = known.where("id != first").select("id", F.lit(True).alias("copy"))
    places = known.where("id = first").select("id", F.explode("anchors").alias("anchor"))
    shared = (places.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("anchor"))
    marked = cut_lineage(places.join(shared, "anchor").groupBy("id").agg(
        F.collect_list("anchor").alias("anchors")))
    sharing = with_possible_member(texts, "id", marked, "id", "near").where("near").drop("near")
    windows = cut_lineage(sharing.join(marked, "id").mapInPandas(
        _windows(window), "id bigint, start int, code bigint"))
    firsts = (windows.groupBy("code").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("code", "low"))
    repeated = (windows.join(firsts, "code").where("id > low")
                .groupBy("id").agg(F.collect_list("start").alias("starts")))
    decided = cut_lineage(repeated.withColumn("copy", F.lit(False)).unionByName(
        copies.withColumn("starts", F.lit(None).cast("array<int>"))))
    # Only texts that may lose words are shuffled to what is decided about them.
    known = with_possible_member(texts, "id", decided, "id", "near")
    whole = known.where("not near").select(
        "id", "text", F.lit(None).cast("array<int>").alias("starts"), F.lit(False).alias("copy"))
    joined = known.where("near").drop("near").join(decided, "id", "left").select(whole.columns)
    out = whole.union(joined).mapInPandas(
        _cut(window), "id bigint, n_words bigint, n_removed bigint, kept_text string")
    return out.withColumnRenamed("id", id_col)


def _window_anchors(codes: np.ndarray, window: int) -> np.ndarray:
    """For each window the smallest hash of the short runs inside it."""
    size = max(1, int(window * ANCHOR_SHARE))
    least, width, count = gram_codes(codes, size), 1, window - size + 1
    while width < count:
        step = min(width, count - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _anchors(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                texts = part["text"].tolist()
                codes, starts = word_codes(texts)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(),
                    # A short text repeats nothing, so it needs no copy check.
                    "digest": [hashlib.blake2b((t or "").encode(), digest_size=16).digest()
                               for t in texts],
                    "anchors": [np.unique(_window_anchors(codes[a:b], window)).view(np.int64)
                                if b - a >= window else np.empty(0, np.int64)
                                for a, b in zip(starts[:-1], starts[1:])]})

    return find


def _windows(window: int):
    """Hashes of the windows whose anchor is among ``anchors``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                codes, starts = word_codes(part["text"].tolist())
                found = []
                for one, wanted, a, b in zip(part["id"], part["anchors"], starts[:-1], starts[1:]):
                    own = codes[a:b]
                    hits = np.flatnonzero(np.isin(_window_anchors(own, window),
                                                  np.asarray(wanted, np.int64).view(np.uint64)))
                    found.append((np.full(len(hits), one, np.int64), hits.astype(np.int32),
                                  gram_codes(own, window)[hits].view(np.int64)))
                ids, begins, hashes = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"id": ids, "start": begins, "code": hashes})

    return find


def _cut(window: int):
    """The text without the words that the windows at ``starts`` cover."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for one, text, starts, copy in zip(part["id"], part["text"], part["starts"],
                                                   part["copy"]):
                    words = (text or "").encode().split()
                    total = len(words)
                    if copy is True and total >= window:
                        words = []
                    elif starts is not None and copy is False:
                        edges = np.zeros(total + 1, np.int64)
                        starts = np.asarray(starts, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + window, -1)
                        words = [words[i] for i in np.flatnonzero(edges[:-1].cumsum() == 0)]
                    rows.append((one, total, total - len(words), b" ".join(words).decode()))
                yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept_text"])

    return cut
