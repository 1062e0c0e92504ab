"""Encoding and alignment of tokens against the tokenizer libraries and plain definitions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm.alignment import PieceTokenizer, align, align_documents, gallop
from tidecast.llm.byte_pairs import (
    SEGMENT_CHARS,
    BytePairTokenizer,
    byte_letters,
    decode,
    decoded,
    encode_documents,
    segments,
    token_bytes,
)

FILE_A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
FILE_B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["<|endoftext|>", "<s>", "</s>", " ", "  ", "   the", "the ", "\n", "\n\n", "\t", "\r\n", "'ll",
         "'", "a", "Zq", "é", "é", "漢字", "\U0001F600", "　", "\x85", "\x1c", "\x00", "½",
         "٣", "99999999", "▁", "�", "​", "_-=", "\U00010940", "꟒"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts of odd characters, spaces and special tokens, with repeats."""
    draw = random.Random(5)
    mixed = ["".join(draw.choices(PARTS, k=draw.randint(1, 15))) for _ in range(400)]
    words = [" ".join(draw.choices(["rain", "rains", "raining", "on", "unbelievably"], k=30))
             for _ in range(40)]
    return [*mixed, *words, *words[:5], None, "", " ", "x" * 5000, "漢" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(2 ** 53 + 1 + i, text, "x") for i, text in enumerate(texts)] + [(None, "lost", "x")],
        "doc_id bigint, text string, ids string")


def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE_A)


def test_ids_and_text_are_those_of_the_library(docs, texts):
    tokenizer = library()
    coded = encode_documents(docs, FILE_A)
    found = {row["doc_id"] - 2 ** 53 - 1: row for row in
             coded.select("*", decoded(F.col("ids"), FILE_A).alias("text")).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[number]["ids"], "<u4").tolist() == ids
        assert found[number]["text"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_any_ids_decode_like_the_library():
    tokens, tokenizer, draw = token_bytes(FILE_A), library(), random.Random(6)
    for _ in range(500):
        ids = [draw.randrange(50_257) for _ in range(8)]
        assert (decode(np.array(ids, "<u4").tobytes(), tokens)
                == tokenizer.decode(ids, skip_special_tokens=False))


def test_cuts_lie_where_no_token_reaches_across():
    tokenizer = BytePairTokenizer(FILE_A)
    word = "漢字" * 4 + "qzx"
    parts = list(tokenizer.fragments(word.encode()))
    assert len(parts) > 1 and b"".join(parts) == word.encode()
    for left, right in zip(parts, parts[1:]):
        assert not any(left[-1:] + right[:1] in token for token in tokenizer.tokens[:50_256])


def test_long_texts_are_cut_at_words():
    text = "some words " * (SEGMENT_CHARS // 5)
    parts = list(segments(text))
    assert len(parts) > 1 and "".join(parts) == text
    assert all(part[0] == " " and part[1] != " " for part in parts[1:])
    assert list(segments("x" * (2 * SEGMENT_CHARS))) == ["x" * (2 * SEGMENT_CHARS)]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_documents(none, FILE_A).count() == 0
    assert align_documents(none, FILE_A, FILE_B).count() == 0


def test_galloping_finds_ranks():
    draw = np.random.default_rng(7)
    for _ in range(500):
        values, among = (np.unique(draw.integers(1, 300, draw.integers(0, 90))) for _ in "ab")
        assert np.array_equal(gallop(values, among), np.searchsorted(among, values))


def test_links_are_all_overlaps():
    draw = np.random.default_rng(8)
    for _ in range(200):
        a, b = (np.append(np.unique(draw.integers(1, 60, draw.integers(0, 30))), 60) for _ in "ab")
        found = align(a, b)
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        assert set(zip(found.links_a.tolist(), found.links_b.tolist())) == {
            (i, j) for i in range(len(a)) for j in range(len(b))
            if starts_a[i] < b[j] and starts_b[j] < a[i]}
        assert len(found.links_a) == len(set(zip(found.links_a.tolist(), found.links_b.tolist())))
        assert a[found.cuts_a].tolist() == b[found.cuts_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_pieces_are_those_of_the_library(texts):
    from sentencepiece import SentencePieceProcessor
    model, ours = SentencePieceProcessor(model_file=FILE_B), PieceTokenizer(FILE_B)
    texts = list(filter(None, texts))
    for text, ids in zip(texts, ours.encode(texts)):
        # A text with the mark that pieces use for spaces is spelled differently by them.
        assert ids.tolist() == ([] if "▁" in text else model.encode(text))


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The result by its definition, comparing every token with every other in its group."""
    from sentencepiece import SentencePieceProcessor
    first, second = library(), SentencePieceProcessor(model_file=FILE_B)
    first.encode_special_tokens = True
    back = {letter: byte for byte, letter in byte_letters().items()}

    def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
        stops = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *stops], stops))

    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(back[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelled_b) != (" " + text).encode():
            found.append((0, 0, [], ""))
            continue
        at_a, at_b = ranges(spelled_a), ranges(spelled_b)
        groups, links, i, j = [], [], 0, 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            in_a = [k for k in range(i, len(a)) if at_a[k][1] <= cut]
            in_b = [k for k in range(j, len(b)) if at_b[k][1] <= cut]
            i, j = i + len(in_a), j + len(in_b)
            links += [(a[p], b[q]) for p in in_a for q in in_b
                      if at_a[p][0] < at_b[q][1] and at_b[q][0] < at_a[p][1]]
            groups.append(",".join(str(a[p]) for p in in_a) + "|" + ",".join(str(b[q]) for q in in_b))
        found.append((len(a), len(b), links, ";".join(groups)))
    count = Counter(pair for _, _, links, _ in found for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return [(n_a, n_b, groups.count("|"), len(links), sum(count[p] == most[p[0]] for p in links),
             sum(count[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
            for n_a, n_b, links, groups in found]


def test_alignment_equals_its_definition(docs, texts):
    texts = [text if text is None or len(text) < 2000 else text[:500] for text in texts]
    short = docs.withColumn("text", F.when(F.length("text") < 2000, F.col("text"))
                            .otherwise(F.left("text", F.lit(500))))
    rows = sorted(align_documents(short.repartition(3), FILE_A, FILE_B).collect())
    assert [tuple(row)[1:] for row in rows] == plain_alignment(texts)
    without = align_documents(short, FILE_A, FILE_B, with_groups=False)
    assert sorted(map(tuple, without.collect())) == [tuple(row)[:-1] for row in rows]
