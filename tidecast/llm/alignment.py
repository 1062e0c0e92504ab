"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Both tokenizers cut a text into byte ranges. Places where tokens of both end split the text
into groups, and every pair of tokens whose ranges overlap is linked. The ends of the shorter
token list are looked up in the longer one by galloping: steps double until an end is passed,
then the range is halved. One such search gives all there is to know. Ends found in both lists
are the cuts, and differences of the ranks are the overlapping ranges.

How many documents link a pair of token ids shows which token of one vocabulary stands for
which of the other. These counts need every document. Instead of shuffling a row per link, each
block of documents keeps the distinct pairs it has; only these are counted and sent back.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.byte_pairs import BytePairTokenizer, Memory, shared_tokenizer
from tidecast.llm.words import chunks
from tidecast.session import cut_lineage

REMEMBERED_WORDS = 300_000   # by each tokenizer
BLOCK_PAIRS = 1 << 19        # distinct pairs after which a block of documents is closed
ROW_PAIRS = 1 << 16          # of which so many are written as one row
_SPACE = "▁"            # how pieces spell a space
_WORD = re.compile(" *[^ ]+| +")
ID_BITS = 20                 # of each id in a pair's code
_DOC = ("block bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, groups string, pairs binary, times binary")
_STAGED = _DOC + ", start bigint, codes array<bigint>, docs array<bigint>"
_RESULT = ("id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
           "count_sum bigint, groups_sha256 string, groups string")


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


_NONE = np.empty(0, np.uint32)


class PieceTokenizer:
    """Ids and bytes of a SentencePiece model's tokens, encoding each distinct word once.

    If no piece has a space after another character, nothing is merged across the start of a
    word, so words are encoded independently; other models encode whole texts.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                       else piece.replace(_SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)
        self._by_word = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        self._space = self._model.piece_to_id(_SPACE)
        self._words = Memory(lambda word: self._checked(word, self._model.encode(word[1:])),
                             REMEMBERED_WORDS)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it; none if the pieces spell another text."""
        texts = [" " + text for text in texts]
        split = [_WORD.findall(text) if self._by_word else [text] for text in texts]
        # All new words are encoded at once, which costs less than one by one.
        new = self._words.unknown(chain.from_iterable(split))
        for word, ids in zip(new, self._model.encode([w[1:] for w in new], num_threads=1)):
            self._words.keep(word, self._checked(word, ids))
        found = [np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4")
                 for words in split]
        return [ids if self.sizes[ids].sum() == len(text.encode()) else ids[:0]
                for text, ids in zip(texts, found)]

    def _checked(self, text: str, ids: list[int]) -> bytes:
        """``ids`` as bytes, or nothing if their pieces do not spell the text."""
        if text == " ":         # the model puts a space before a text, but not before an empty one
            ids = [self._space]
        same = b"".join(map(self.tokens.__getitem__, ids)) == text.encode()
        return array("I", ids).tobytes() if same else b""


class Alignment(NamedTuple):
    """Links and groups of consecutive texts' tokens."""

    links_a: np.ndarray      # positions of linked tokens, pair by pair
    links_b: np.ndarray
    cuts_a: np.ndarray       # whether a group ends with each token
    cuts_b: np.ndarray


def gallop(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values`` how many of the sorted ``among`` are smaller.

    A value is looked for from where an earlier one was found. Values between two that are
    found already are searched in lockstep, half of them in the last round.
    """
    found = np.zeros(len(values), np.int64)
    if not len(values):
        return found
    padded = np.append(among, np.iinfo(np.int64).max)
    last = len(among)
    stride = 1 << (len(values) - 1).bit_length()
    places, before = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        wanted, low = values[places], found[before]
        step = np.ones(len(places), np.int64)
        going = np.flatnonzero(padded[low] < wanted)
        high = low.copy()                    # the first one not smaller lies in low..high
        while len(going):
            low[going] = high[going] + 1
            high[going] = np.minimum(low[going] + step[going] - 1, last)
            step[going] *= 2
            going = going[padded[high[going]] < wanted[going]]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            smaller = padded[middle] < wanted[open_]
            low[open_] = np.where(smaller, middle + 1, low[open_])
            high[open_] = np.where(smaller, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        found[places] = low
        stride >>= 1
        if not stride:
            return found
        places = np.arange(stride, len(values), 2 * stride)
        before = places - stride


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two tokenizations of the same bytes, given by the ends of their tokens."""
    if len(ends_b) < len(ends_a):
        other = align(ends_b, ends_a)
        return Alignment(other.links_b, other.links_a, other.cuts_b, other.cuts_a)
    last = gallop(ends_a, ends_b)            # the token of b that holds the last byte
    cuts_a = ends_b[last] == ends_a
    cuts_b = np.zeros(len(ends_b), bool)
    cuts_b[last[cuts_a]] = True
    first = np.append(0, last[:-1] + cuts_a[:-1])[:len(last)]
    count = last - first + 1
    links_a = np.repeat(np.arange(len(ends_a)), count)
    links_b = np.arange(len(links_a)) + np.repeat(first - (count.cumsum() - count), count)
    return Alignment(links_a, links_b, cuts_a, cuts_b)


class _Side(NamedTuple):
    """One tokenizer's tokens of consecutive texts."""

    ids: np.ndarray
    ends: np.ndarray         # byte ends over all texts
    counts: np.ndarray       # tokens per text


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (a) and of a SentencePiece model (b)."""

    def __init__(self, a: BytePairTokenizer, b: PieceTokenizer):
        self._a, self._b = a, b
        if max(len(a.tokens), len(b.tokens)) > 1 << ID_BITS:
            raise ValueError("a vocabulary is too large")
        self._sizes_a = np.array([len(t) for t in a.tokens], np.int64)
        # Every id with what follows it in a group list: first a's, then b's.
        self._written = [f"{i}{mark}" for i in range(len(a.tokens)) for mark in ",|"]
        self._from_b = len(self._written)
        self._written += [f"{i}{mark}" for i in range(len(b.tokens)) for mark in ",;"]

    def tokens(self, text: str, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers, none if the pieces differ from the text."""
        if not len(pieces):
            return _NONE, _NONE
        return np.frombuffer(self._a.encode(" " + text), "<u4"), pieces

    def side(self, parts: list[np.ndarray], sizes: np.ndarray) -> _Side:
        ids = np.concatenate(parts).astype(np.int64)
        return _Side(ids, sizes[ids].cumsum(), np.array([len(p) for p in parts], np.int64))

    def __call__(self, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """A row per text, and of all links the text's number and the pair of ids as one code."""
        pieces = iter(self._b.encode([text for text in texts if text]))
        pairs = [self.tokens(text, next(pieces)) if text else (_NONE, _NONE) for text in texts]
        n_a, n_b = (np.array([len(p[k]) for p in pairs], np.int64) for k in (0, 1))
        n_groups, n_links, groups = np.zeros_like(n_a), np.zeros_like(n_a), [""] * len(texts)
        owners, codes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        # The shorter list drives the search, so texts are parted by which one that is.
        for chosen in (np.flatnonzero((n_a > 0) & (n_a <= n_b)), np.flatnonzero(n_a > n_b)):
            if not len(chosen):
                continue
            a = self.side([pairs[i][0] for i in chosen], self._sizes_a)
            b = self.side([pairs[i][1] for i in chosen], self._b.sizes)
            found = align(a.ends, b.ends)
            owner = np.repeat(np.arange(len(chosen)), a.counts)
            n_groups[chosen] = np.bincount(owner[found.cuts_a], minlength=len(chosen))
            owner = owner[found.links_a]
            n_links[chosen] = np.bincount(owner, minlength=len(chosen))
            for text, written in zip(chosen.tolist(), self._groups(a, b, found)):
                groups[text] = written
            owners.append(chosen[owner])
            codes.append((a.ids[found.links_a] << ID_BITS) + b.ids[found.links_b])
        rows = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                             "groups": groups})
        return rows, np.concatenate(owners), np.concatenate(codes)

    def _groups(self, a: _Side, b: _Side, found: Alignment) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = (np.flatnonzero(cuts) + 1 for cuts in (found.cuts_a, found.cuts_b))
        group_a, group_b = (c.cumsum() - c for c in (found.cuts_a, found.cuts_b))
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        # A group's tokens of a come after all earlier groups, those of b after a's as well.
        order[np.arange(len(a.ids)) + np.append(0, ends_b)[group_a]] = 2 * a.ids + found.cuts_a
        order[np.arange(len(b.ids)) + ends_a[group_b]] = self._from_b + 2 * b.ids + found.cuts_b
        written = list(map(self._written.__getitem__, order.tolist()))
        stops = (a.counts + b.counts).cumsum().tolist()
        return ["".join(written[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


@lru_cache(maxsize=1)
def _aligner(file_a: str, file_b: str) -> Aligner:
    return Aligner(shared_tokenizer(file_a, False, REMEMBERED_WORDS), PieceTokenizer(file_b))


class _Block:
    """The distinct id pairs of a block of documents and how many documents link each."""

    def __init__(self, number: int):
        self.number = number
        self.codes = np.empty(0, np.int64)       # sorted
        self.places = np.empty(0, np.int64)      # by order of arrival, which stays
        self.docs = np.empty(0, np.int64)        # by place

    def add(self, codes: np.ndarray) -> np.ndarray:
        """Count codes, distinct within each document, and return their places."""
        distinct, back, count = np.unique(codes, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.codes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != distinct[inside]
        places = np.empty(len(distinct), np.int64)
        places[~new] = self.places[at[~new]]
        places[new] = len(self.docs) + np.arange(np.count_nonzero(new))
        self.docs = np.append(self.docs, np.zeros(np.count_nonzero(new), np.int64))
        self.docs[places] += count
        self.codes = np.insert(self.codes, at[new], distinct[new])
        self.places = np.insert(self.places, at[new], places[new])
        return places[back]

    def rows(self) -> pd.DataFrame:
        codes = np.empty(len(self.codes), np.int64)
        codes[self.places] = self.codes
        starts = range(0, len(codes), ROW_PAIRS)
        rows = pd.DataFrame({"block": self.number, "start": list(starts),
                             "codes": [codes[s:s + ROW_PAIRS] for s in starts],
                             "docs": [self.docs[s:s + ROW_PAIRS] for s in starts]})
        return rows.assign(id=0, n_a=0, n_b=0, n_groups=0, n_links=0, groups_sha256="", groups="",
                           pairs=b"", times=b"")


def align_documents(docs: DataFrame, file_a: str, file_b: str, with_groups: bool = True,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE file and of a SentencePiece model lie in each document.

    Rows ``(<id_col>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256[, groups])``:
    tokens, groups and links; the links whose pair of ids is the most frequent one of its first
    id, ties included; the sum of the pairs' frequencies over all links. A pair's frequency is the
    number of documents that link it. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``, and the
    digest is that of this text. Special tokens' strings are ordinary text, and each text is read
    with a space before it. Null and empty texts, and those whose bytes a tokenizer changes, have
    no tokens: all numbers are 0 and both texts empty. Repeated rows count as documents of their
    own; rows without an id and other columns are ignored; an empty table gives no rows. Both
    files must be readable on every machine.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = cut_lineage(texts.mapInPandas(_linker(file_a, file_b, with_groups), _STAGED))
    pairs = table.where("start >= 0").select(
        "block", "start", F.posexplode(F.arrays_zip("codes", "docs")).alias("at", "pair")).select(
        "block", (F.col("start") + F.col("at")).alias("place"), F.col("pair.codes").alias("code"),
        F.col("pair.docs").alias("docs"))
    frequency = pairs.groupBy("code").agg(F.sum("docs").alias("frequency"))
    first_id = F.shiftright("code", ID_BITS).alias("a")
    # One row per id of the vocabulary, whatever the number of documents.
    highest = frequency.groupBy(first_id).agg(F.max("frequency").alias("highest"))
    counted = pairs.join(frequency, "code").withColumn("a", first_id).join(
        F.broadcast(highest), "a").select(
        F.col("block").alias("holder"), "place", "frequency",
        (F.col("frequency") == F.col("highest")).alias("best"))
    done = (table.where("start < 0").select(*_names(_DOC)).groupBy("block")
            .cogroup(counted.groupBy("holder")).applyInPandas(_with_frequencies, _RESULT))
    return (done if with_groups else done.drop("groups")).withColumnRenamed("id", id_col)


def _linker(file_a: str, file_b: str, with_groups: bool):
    """A row per document, and the distinct pairs of each block in rows of their own."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(file_a, file_b)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in chunks(batch):
                rows, owner, codes = aligner(part["text"].tolist())
                found, times = np.unique((owner << 2 * ID_BITS) + codes, return_counts=True)
                stops = np.searchsorted(found, np.arange(1, len(part) + 1) << 2 * ID_BITS)
                bounds = list(zip([0, *stops], stops))
                places = block.add(found & ((1 << 2 * ID_BITS) - 1)).astype("<u4")
                times = times.astype("<u4")
                yield rows.assign(
                    block=block.number, id=part["id"].to_numpy(),
                    groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else ""
                                   for g in rows["groups"]],
                    groups=rows["groups"] if with_groups else "",
                    pairs=[places[a:b].tobytes() for a, b in bounds],
                    times=[times[a:b].tobytes() for a, b in bounds],
                    start=-1, codes=[[]] * len(rows), docs=[[]] * len(rows))
                if len(block.codes) >= BLOCK_PAIRS:
                    yield block.rows()
                    block = _Block(block.number + 1)
        if len(block.codes):
            yield block.rows()

    return link


def _with_frequencies(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with sums over their links."""
    place = pairs["place"].to_numpy()
    frequency, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    frequency[place], best[place] = pairs["frequency"].to_numpy(), pairs["best"].to_numpy()
    linked, times = (np.frombuffer(b"".join(docs[name]), "<u4").astype(np.int64)
                     for name in ("pairs", "times"))
    stops = docs["pairs"].str.len().to_numpy(np.int64).cumsum() // 4

    def per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, (values[linked] * times).cumsum())[np.append(0, stops)])

    return docs.assign(n_best=per_document(best), count_sum=per_document(frequency))[_names(_RESULT)]
