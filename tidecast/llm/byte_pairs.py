"""Byte-level BPE encoding and decoding of texts, word by word.

A text is split into words by the tokenizer's pattern. Two neighbouring bytes that stand side
by side in no token of the vocabulary can never be merged, so a word is also cut between
them. The fragments are encoded independently and their ids put together, which gives the same
ids as encoding the text as a whole: long runs without spaces become short fragments, and each
distinct word is encoded once per worker.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.words import chunks

# How byte-level tokenizers of this family split a text before merging.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SEGMENT_CHARS = 1_000_000
REMEMBERED_WORDS = 150_000
LONGEST_REMEMBERED = 64
# A single space between two other characters always begins a word.
_WORD_START = regex.compile(r"(?<=\S) (?=\S)")


class Memory(dict):
    """Results of ``compute`` by text; long texts are not kept.

    A full memory starts anew, but texts still in use are taken over from before.
    """

    def __init__(self, compute: Callable[[str], bytes], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self._limit = limit
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        value = self._older.get(text)
        if value is None:
            value = self._compute(text)
        self.keep(text, value)
        return value

    def keep(self, text: str, value: bytes) -> None:
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self._limit:
                self._older = dict(self)
                self.clear()
            self[text] = value

    def unknown(self, texts: Iterable[str]) -> list[str]:
        """The distinct texts that are not known."""
        new = filterfalse(self.__contains__, set(texts))
        return list(filterfalse(self._older.__contains__, new))


class BytePairTokenizer:
    """Encodes texts as ``tokenizers`` does with the same file, without adding tokens.

    With ``special`` the special tokens' strings in a text become those tokens; else they are
    ordinary text.
    """

    def __init__(self, path: str, special: bool = True, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter, added = spec["pre_tokenizer"], spec["added_tokens"]
        if (spec["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter["use_regex"] or spec["model"]["type"] != "BPE"
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokens_of = self._tokenizer.model.tokenize     # merges the bytes of a fragment
        self._letters = byte_letters()
        self.tokens = token_bytes(path)
        special_ids = {token["id"] for token in added}
        self._joined = {pair for number, token in enumerate(self.tokens)
                        if number not in special_ids for pair in pairwise(token)}
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added if special}
        names = sorted(self._added, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._words = Memory(self._encode_word, remembered)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        parts = self._special.split(text) if self._special else [text]
        out = []
        for number, part in enumerate(parts):
            if number % 2:
                out.append(self._added[part])
            else:
                out += [b"".join(map(self._words.__getitem__, self._split(segment)))
                        for segment in segments(part)]
        return b"".join(out)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or unsettled_letters().isdisjoint(text):
            return WORD.findall(text)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]

    def fragments(self, word: bytes) -> Iterator[bytes]:
        """``word`` cut wherever two neighbouring bytes occur in no token."""
        start = 0
        for at, pair in enumerate(pairwise(word), 1):
            if pair not in self._joined:
                yield word[start:at]
                start = at
        yield word[start:]

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        if self._joined.issuperset(pairwise(data)):
            return self._merge(data)
        return b"".join(map(self._merge, self.fragments(data)))

    def _merge(self, fragment: bytes) -> bytes:
        letters = fragment.decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._tokens_of(letters)]).tobytes()


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary file, by id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    back = {letter: byte for byte, letter in byte_letters().items()}
    vocab, added = spec["model"]["vocab"], spec["added_tokens"]
    tokens = [b""] * (max([*vocab.values(), *(t["id"] for t in added)]) + 1)
    for token, number in vocab.items():
        tokens[number] = bytes(back[letter] for letter in token)
    for token in added:
        tokens[token["id"]] = token["content"].encode()
    return tokens


def decode(ids: bytes, tokens: list[bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    numbers = np.frombuffer(ids, "<u4")
    numbers = numbers[numbers < len(tokens)]
    return b"".join(map(tokens.__getitem__, numbers.tolist())).decode("utf-8", "replace")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabulary files.

    Visible characters of Latin-1 stand for themselves, the others are numbered from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {
        byte: chr(256 + number) for number, byte in enumerate(hidden)}


@lru_cache(maxsize=1)
def unsettled_letters() -> frozenset[str]:
    """Letters and digits that were no such in Unicode 3.2.

    Libraries with different Unicode tables may disagree on them, so texts that hold one are
    split by the tokenizer itself.
    """
    old, is_letter = unicodedata.ucd_3_2_0.category, regex.compile(r"[\p{L}\p{N}]").match
    return frozenset(c for c in map(chr, range(0x80, 0x110000))
                     if old(c)[0] not in "LN" and is_letter(c))


def segments(text: str) -> Iterator[str]:
    """Consecutive parts of a long text, cut only where a word begins."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        cut = _WORD_START.search(text, start + SEGMENT_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def shared_tokenizer(path: str, special: bool = True,
                     remembered: int = REMEMBERED_WORDS) -> BytePairTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task per core
    return BytePairTokenizer(path, special, remembered)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, ids)``, one per document: its token ids, little-endian 32-bit.

    Null and empty texts have no ids. Special tokens' strings in texts become those tokens.
    ``tokenizer_file`` must be readable on every machine. Rows without an id and other columns
    are ignored; repeated rows give equal results; an empty table gives no rows.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(tokenizer_file)
        for batch in batches:
            for part in chunks(batch):
                yield pd.DataFrame({"id": part["id"].to_numpy(), "ids": [
                    tokenizer.encode(text or "") for text in part["text"]]})

    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        encode, "id bigint, ids binary").withColumnRenamed("id", id_col)


def decoded(ids: Column, tokenizer_file: str) -> Column:
    """Column with the text of token ids; null stays null."""
    @F.pandas_udf("string")
    def texts(batch: pd.Series) -> pd.Series:
        tokens = token_bytes(tokenizer_file)
        return pd.Series([None if one is None else decode(one, tokens) for one in batch],
                         dtype=object)

    return texts(ids)
