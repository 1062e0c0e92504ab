"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut; the pieces are packed by their length histogram
alone. Lengths are placed longest first, each into the packs with the most room, and packs
that are filled alike are counted rather than listed. The histogram has one entry per
length, so this plan stays small however many documents there are. It is joined back to
the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.words import chunks
from tidecast.operators.ordering import with_global_position
from tidecast.session import cut_lineage

CACHED_WORDS = 300_000


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
                   with_ids: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token pieces of all documents with their places in sequences of ``length`` tokens.

    Rows ``(<id_col>, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids])``: the
    piece holds the document's tokens from ``start`` on, ``end_id`` being the last of each
    document, and lies at ``offset`` of its sequence. ``ids`` are the tokens themselves. A
    null or empty text is ``end_id`` alone. ``tokenizer_file`` must be readable on every
    machine. Rows with a repeated or null id are packed like any other; other columns are
    ignored; an empty table gives no rows.
    """
    schema = ("id bigint, named boolean, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
              + ", ids array<int>" * with_ids)
    # Null ids are set aside, as a batch that has one would turn the others into floats.
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(0)).alias("id"),
                        F.col(id_col).isNotNull().alias("named"), F.col(text_col).alias("text"))
    pieces = cut_lineage(texts.mapInPandas(
        _cutter(tokenizer_file, end_id, length, with_ids), schema)
        .withColumn("piece", F.monotonically_increasing_id()))
    counts = np.zeros(length + 1, np.int64)
    # One row per length.
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = packing_plan(counts)
    before = counts.cumsum() - counts
    ranked = with_global_position(pieces.drop("ids"), ["length", "id", "start", "piece"], "pos")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["length"].to_numpy()
            rank = batch.pop("pos").to_numpy() - 1 - before[own]
            batch["sequence_id"], batch["offset"] = places(plan, own, rank)
            yield batch

    packed = ranked.mapInPandas(
        place, "id bigint, named boolean, start bigint, length bigint, ids_crc32 bigint, "
               "doc_tokens bigint, piece bigint, sequence_id bigint, offset bigint")
    if with_ids:
        packed = packed.join(pieces.select("piece", "ids"), "piece")
    return packed.withColumn("id", F.when(F.col("named"), F.col("id"))).drop(
        "named", "piece").withColumnRenamed("id", id_col)


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows ``(length, first rank, first sequence, offset)``: pieces of that length from that
    rank on lie at ``offset`` of consecutive sequences, up to the next row's rank. Sorted.
    """
    room = len(counts) - 1
    packs = []                      # heap of (-free, first sequence, number of packs)
    plan, sequences = [], 0
    for length in range(room, 0, -1):
        left, rank = int(counts[length]), 0
        while left:
            if packs and -packs[0][0] >= length:
                free, first, number = heapq.heappop(packs)
                free = -free
                if number > left:
                    heapq.heappush(packs, (-free, first + left, number - left))
                    number = left
            else:
                # Just enough new packs to hold the rest.
                free, first, number = room, sequences, -(-left // (room // length))
                sequences += number
            plan.append((length, rank, first, room - free))
            if free > length:
                heapq.heappush(packs, (length - free, first, number))
            left, rank = left - number, rank + number
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def places(plan: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple:
    """Sequence and offset of the pieces with these lengths and ranks."""
    shift = 1 << 48
    row = np.searchsorted(plan[:, 0] * shift + plan[:, 1], lengths * shift + ranks, "right") - 1
    return plan[row, 2] + ranks - plan[row, 1], plan[row, 3]


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, tokenizing each word once.

    Valid for tokenizers that ignore white space and case and keep letters and digits apart
    from punctuation: a text's ids are then those of its words, and a word's those of the
    part before a full stop or comma and of the rest.
    """

    _stop = re.compile(rb"(?<=[a-z0-9])(?=[.,])")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self._encode, self._merge = tokenizer.encode_batch_fast, tokenizer.model.tokenize
        # Two generations: words still in use survive when the older ones are dropped.
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [self._words(text) for text in texts]
        new = []
        for word in set().union(*split):
            if word not in self._known:
                ids = self._older.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self._known[word] = ids
        # Lower-case ASCII words need no normalizing or splitting before the merges.
        plain = [w for w in new if w.isalpha() and w.islower()]
        for word in plain:
            ids = [token.id for token in self._merge(word.decode())]
            self._known[word] = array("I", ids).tobytes()
        if rest := [w for w in new if w not in self._known]:
            coded = self._encode([w.decode() for w in rest], add_special_tokens=False)
            self._known.update((w, array("I", c.ids).tobytes()) for w, c in zip(rest, coded))
        out = [b"".join(map(self._known.__getitem__, words)) for words in split]
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        return out

    def _words(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        if b"<|" not in data:       # special tokens are spelled in lower case
            data = data.lower()
        return self._stop.sub(b" ", data).split()


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def _cutter(tokenizer_file: str, end_id: int, length: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs a task per core
        tokenize = _tokenizer(tokenizer_file)
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for one, named, ids in zip(part["id"], part["named"],
                                           tokenize(part["text"].tolist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        piece = ids[4 * start:4 * (start + length)]
                        rows.append((one, named, start, len(piece) // 4, zlib.crc32(piece), total,
                                     np.frombuffer(piece, "<i4"))[:6 + with_ids])
                yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        names = ["id", "named", "start", "length", "ids_crc32", "doc_tokens",
                 "ids"][:6 + with_ids]
        return pd.DataFrame(rows, columns=names)

    return cut
