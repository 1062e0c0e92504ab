"""Corpus operators against brute force, round trips and odd rows on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.decontamination import (
    SeedIndex,
    find_benchmark_passages,
    overlap,
    without_benchmark_passages,
)
from tidecast.llm.expressions import in_share
from tidecast.llm.fingerprints import fingerprint, fingerprint_text, likeness
from tidecast.llm.licenses import find_licenses, known_notices
from tidecast.llm.near_duplicates import near_duplicate_groups
from tidecast.llm.packing import WordTokenizer, pack_documents
from tidecast.llm.repeated_passages import remove_repeated_passages
from tidecast.llm.secrets import (
    TOKEN,
    RandomField,
    Tagger,
    features,
    find_secrets,
    is_code_like,
    mask_secrets,
    pattern_spans,
    train_tagger,
)
from tidecast.llm.sharding import assign_shards, jump_hash
from tidecast.llm.toxicity import (
    TERM_CHARS,
    Lexicon,
    _terms,
    abuse_score,
    held_out,
    learn_lexicon,
    score_toxicity,
)
from tidecast.llm.warc import SEGMENT_CHARS, parse_records, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, id string, score string, component string"


def texts(count: int, size: int = 120, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    return [" ".join(draw.choices(words, k=draw.randint(1, size))) for _ in range(count)]


def edited(text: str, share: float, draw: random.Random) -> str:
    return " ".join(f"e{draw.random()}" if draw.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Ids and texts with copies, near copies, short, empty, null, long and odd texts."""
    draw = random.Random(2)
    base = texts(40)
    base += [edited(t, s, draw) for t in base[:20] for s in (0.01, 0.03, 0.08)]
    base += base[:5] + [None, "", " \t\n", "one", "one", "two words", "TWO words",
                        "é ü  　 ñ", " ".join(texts(60, 400, seed=3))]
    draw.shuffle(base)
    return list(enumerate(base))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use inside, and one without an id."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows]
                                 + [(None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, size: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_components_match_union_find(spark):
    draw = random.Random(4)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(400, 440)] + [(7, 7), (None, 3)]
    parent = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a in parent and b in parent:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b")
    assert sorted(map(tuple, found.collect())) == sorted((n, root(n)) for n in parent)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicate_groups(docs, size, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(found) == len(rows)


def test_crowded_regions_are_compared_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicate_groups(docs).collect()}
    monkeypatch.setattr("tidecast.llm.near_duplicates.BLOCK_TEXTS", 2)
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == whole


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages_match_brute_force(docs, rows, window):
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").encode().split()
        runs = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected[i] = (len(words), len(gone), kept)
        seen.update(runs)
    found = remove_repeated_passages(docs, window).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_fingerprints_estimate_similarity(spark):
    draw = random.Random(5)
    base = [" ".join(f"v{draw.randrange(5000)}" for _ in range(300)) for _ in range(40)]
    pairs = [(t, edited(t, 0.05, draw)) for t in base] + [("", None), ("a b", "a b"), ("a", "b")]
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "*", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"),
        fingerprint_text(fingerprint(F.col("a"))).alias("text")).collect()
    exact = [len(shingles(a, 5) & shingles(b, 5)) / len(shingles(a, 5) | shingles(b, 5))
             for a, b in pairs[:40]]
    error = np.array([r["near"] for r in found[:40]]) - exact
    assert abs(error.mean()) < 0.03 and abs(error).max() < 0.2
    assert found[40]["near"] == found[41]["near"] == 1 and found[42]["near"] < 0.2
    assert all(len(r["text"]) == 256 for r in found)


def test_packing_covers_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["It's <|endoftext|>x", "a..b,c.,d é. ”. x”. 3.,4", "İ ß ﬁ <|ENDOFTEXT|>", "a\x1cb"]
    assert [list(np.frombuffer(b, "<u4")) for b in WordTokenizer(path)(odd)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in odd]
    repeated = 10**17 + 1
    more = docs.select("doc_id", "text").union(
        docs.where("doc_id is null").select(F.lit(repeated), F.lit("same id")).union(
            docs.where("doc_id is null").select(F.lit(repeated), F.lit("same id"))))
    pieces = sorted(pack_documents(more, path, 2, length=64).collect(),
                    key=lambda r: (r["doc_id"] or -1, r["start"]))
    ids = [*tokenizer.encode("same id", add_special_tokens=False).ids, 2]
    assert [p["ids"] for p in pieces if p["doc_id"] == repeated] == [ids, ids]
    for i, text in [*rows, (None, "no id")]:
        own = [p for p in pieces if p["doc_id"] == i]
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [t for p in own for t in p["ids"]] == ids
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes())
    at = {}
    for p in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert p["offset"] == at.get(p["sequence_id"], 0)
        at[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(at.values()) <= 64 and sum(at.values()) > 0.95 * 64 * len(at)


def test_shards_are_stable_and_gapless(docs, rows):
    keys = np.arange(20_000)
    before, after = jump_hash(keys, 10), jump_hash(keys, 11)
    assert set(after[before != after]) == {10} and np.bincount(before).min() > 1800
    found = assign_shards(docs, 4).collect()
    assert len(found) == len(rows)
    by_id = dict(rows)
    for shard in range(4):
        own = sorted((r["slot"], r["doc_id"]) for r in found if r["shard"] == shard)
        assert [s for s, _ in own] == list(range(len(own))) and own == sorted(own)
    for r in found:
        data = (by_id[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))


def test_benchmark_passages_survive_substitutions(spark, docs, empty):
    draw = random.Random(6)
    items = [" ".join(f"q{draw.randrange(900)}" for _ in range(n)) for n in (40, 25, 6, 3)]
    changed = items[0].split()
    changed[7::9] = ["other"] * len(changed[7::9])
    hosts = [(1000, "before it " + items[1].upper() + " after"), (1001, " ".join(changed)),
             (1002, "x " + items[2] + " y"), (1003, items[3])]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(hosts, "doc_id bigint, text string"))
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in
             find_benchmark_passages(more, benchmark).collect()}
    assert set(found) == {(1000, 1), (1001, 0), (1002, 2), (1003, 3)}
    assert (found[1000, 1]["start"], found[1000, 1]["length"]) == (2, 25)
    left = without_benchmark_passages(more, benchmark)
    assert left.count() == more.count() - 4
    assert without_benchmark_passages(more, benchmark.limit(0)).count() == more.count()


@pytest.mark.parametrize(("size", "changed", "length"), [
    (20, [4, 9], 20), (15, [3], 15), (50, range(10, 20), 50), (60, range(10, 30), 30)])
def test_changed_words_do_not_hide_the_rest_of_a_passage(size, changed, length):
    item = [f"q{i}" for i in range(size)]
    copy = [f"other{i}" if i in changed else word for i, word in enumerate(item)]
    found = SeedIndex([7], [" ".join(item)]).search(["none", " ".join(["so", *copy, "there"])])
    assert found == {(1, 0): (1 + size - length, length, sum(
        i not in changed for i in range(size - length, size)))}


@pytest.mark.parametrize("size", range(1, 13))
def test_short_items_are_found_with_every_allowed_change(size):
    item = [f"q{i}" for i in range(size)]
    around = ["so"] if size >= 5 else []
    index = SeedIndex([7], [" ".join(item)])
    for changed in combinations(range(size), size // 5):
        copy = [f"other{i}" if i in changed else word for i, word in enumerate(item)]
        found = index.search([" ".join([*around, *copy, *around])])
        assert found == {(0, 0): (len(around), size, size - size // 5)}
    assert not index.search([" ".join(["so", *item[:-1], "there"])]) or size >= 5


@pytest.mark.parametrize("size", range(13, 21))
def test_long_items_are_found_with_every_allowed_change(size):
    item = [f"q{i}" for i in range(size)]
    index = SeedIndex([7], [" ".join(item)])
    changes = list(combinations(range(size), size // 5))
    found = index.search([" ".join(["so", *("other" if i in changed else word for i, word in
                                            enumerate(item)), "there"]) for changed in changes])
    assert found == {(i, 0): (1, size, size - size // 5) for i in range(len(changes))}


def test_a_share_of_very_many_rows_is_not_rounded_to_none(spark):
    many = spark.range(1_000_000)
    assert many.where(in_share(F.col("id"), 1)).count() == 1_000_000
    assert many.where(in_share(F.col("id"), 0.02)).count() == pytest.approx(20_000, rel=0.05)
    # 20,000 of 10^11 rows: the bound still lies above the lowest hash, by as much as it should.
    bound = in_share(F.lit(0), 20_000 / 10 ** 11)._jc.toString()
    assert any(int(number) + 2 ** 63 == pytest.approx(2 ** 64 * 2e-7, rel=1e-6)
               for number in re.findall(r"-?\d{10,}", bound))


def test_longest_overlap_matches_all_runs():
    draw = np.random.default_rng(9)
    for _ in range(300):
        equal = draw.random(draw.integers(1, 40)) < 0.75
        runs = [(j - i, int(equal[i:j].sum())) for i in range(len(equal))
                for j in range(i + 1, len(equal) + 1)
                if equal[i] and equal[j - 1] and 5 * equal[i:j].sum() >= 4 * (j - i)]
        begin, length, same = overlap(equal, False)
        assert length == max(runs, default=(0, 0))[0] and same == equal[begin:begin + length].sum()


def test_secret_patterns():
    # All credentials here are made up for the test.
    text = 'é API_KEY = "abcdefgh1" AKIAABCDEFGHIJKL token=short token: secret: abcdefgh12 ' + "0f" * 16
    kinds = [(k, text[a:b]) for k, a, b in pattern_spans(text)]
    assert kinds == [("assign", 'API_KEY = "abcdefgh1'), ("access", "AKIAABCDEFGHIJKL"),
                     ("hex", "0f" * 16)]
    assert mask_secrets("ab cd ef", [("hex", 0, 4), ("assign", 3, 5)], "#") == "# ef"


def test_tagger_finds_secrets_without_a_telling_name(spark, docs):
    # Made-up credentials and phone numbers.
    draw = random.Random(7)
    made = [f"the {k} text token = \"{draw.getrandbits(160):040x}\" goes on" for k in range(80)]
    made += [f"call 555-{draw.randrange(9999):04d} in {draw.randrange(99)} days" for _ in range(80)]
    field = train_tagger(spark.createDataFrame([(t,) for t in made], "text string"))
    asked = spark.createDataFrame(
        [(1, f'my bearer = "{"9F3A01BC" * 5}" is'), (2, "call 555-0199 in 12 days"), (3, None)],
        "doc_id int, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_secrets(asked, field).collect()}
    assert found[2] == found[3] == []
    assert train_tagger(docs) is None
    assert find_secrets(docs, None).where("size(spans) > 0").count() == 0


def test_best_path_equals_all_paths():
    draw = np.random.default_rng(5)
    for _ in range(60):
        field = RandomField()
        field.steps += draw.normal(0, 2, (3, 3))
        scores = draw.normal(0, 3, (6, 3)) + [draw.integers(0, 8), 0, 0]

        def worth(tags):
            path = [0, *tags, 0]
            return sum(field.steps[a, b] for a, b in pairwise(path)) + sum(
                scores[i, t] for i, t in enumerate(tags))

        assert tuple(field.decode(scores)) == max(product(range(3), repeat=6), key=worth)


def test_batches_score_tokens_like_their_features(monkeypatch):
    # Made-up credentials.
    asked = ["key = Zx81kQ02 and more", "", "a {b} = c; d = 7f;", "é ^ is plain " * 5]
    parts = [[None, None, *TOKEN.findall(t), None] for t in asked]
    field = RandomField(frozenset(["and", "is"]))
    draw = np.random.default_rng(3)
    rows = [features(p, is_code_like(t), field.common) for p, t in zip(parts, asked)]
    field.weights = {f: draw.normal(size=3) for part in rows for row in part for f in row}
    monkeypatch.setattr("tidecast.llm.secrets.PIECE_CHARS", 4)
    tagger, seen = Tagger(field), []
    monkeypatch.setattr(field, "decode", lambda scores: seen.append(scores) or np.zeros(len(scores)))
    tagger.find(asked)
    wanted = np.array([field.score(row) for part in rows for row in part])
    assert np.allclose(seen[0][seen[0][:, 0] < 5e3], wanted)


def test_tagger_finds_secrets_in_plain_prose(spark):
    # Made-up credentials in made-up sentences.
    draw = random.Random(13)
    words = ("river stone paper green table lemon window garden silver doctor market simple orange "
             "bridge forest winter summer yellow wrong missing").split()
    made = [" ".join([*draw.choices(words, k=30), *extra, *draw.choices(words, k=30)])
            for k in range(300)
            for extra in [[f'token = "{draw.getrandbits(80):020x}"'] if k % 3 else ["in", str(k)]]]
    tagger = Tagger(train_tagger(spark.createDataFrame([(t,) for t in made], "text string")))
    asked = {"green table the password is horsebattery in the garden": ["horsebattery"],
             "green table the password is wrong in the garden": [],
             "green table the lemon is horsebattery in the garden": [],
             " ".join(words * 50): []}
    found = [[text[a:b] for _, a, b in spans] for text, spans in zip(asked, tagger.find(list(asked)))]
    assert found == list(asked.values())


def test_tagger_masks_secrets_of_letters(spark):
    # Made-up credentials.
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    made = [f"the {'big ' * (k % 3)}text has password: {''.join(draw.choices(letters, k=20))} in it"
            for k in range(80)] + [f"note: the {w} text goes on and on" for w in texts(80, 9)]
    field = train_tagger(spark.createDataFrame([(t,) for t in made], "text string"))
    asked = "the text has db_pass: correctHorseBattery in it"
    found = [asked[a:b] for _, a, b in Tagger(field).find([asked])[0]]
    assert found == ["correctHorseBattery"]


def test_lexicon_automaton_accepts_one_edit():
    word = "horrid"
    lexicon = Lexicon(frozenset({word}), frozenset({"vile"}), frozenset({word}))
    letters = "abhordi"
    near = {word[:i] + c + word[i + k:] for i in range(7) for k in (0, 1) for c in ["", *letters]}
    assert all(lexicon.match(w) for w in near if w)
    assert lexicon.match("vileness") == ("vile", 0)
    assert not any(lexicon.match(w) for w in ("horr", "hoorridd", "torrif", "", "evil"))
    assert abuse_score("You horrid one", lexicon)[0] >= 0.5
    assert abuse_score('the word "horrid" is old', lexicon)[0] < 0.5


def test_misspelled_forms_of_a_stem_are_found(spark):
    # Invented terms of abuse in three forms, and an ordinary word one letter away from one.
    draw = random.Random(10)
    forms = ["grubwort", "grubworts", "grubwortish", "snarkle"]
    made = [[f"w{draw.randrange(900)}x" for _ in range(30)] for _ in range(400)]
    for i, words in enumerate(made):
        for term in (forms[i % 3], "snarkle") if i < 150 else ("sparkle",):
            words.insert(draw.randrange(30), term)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(400)],
                                   "doc_id bigint, toxic int")
    lexicon = learn_lexicon(docs, labels)
    assert lexicon.stems
    for word in (*forms, "grvbwort", "grvbworts", "gubwortish", "rubwortish",
                 "grubwoort", "grvbwortism", "snerkle", "snarkl"):
        assert lexicon.match(word), word
    assert not any(map(lexicon.match, ("sparkle", "grab", "w12x", "snark")))


def test_terms_are_held_for_little_text_at_once():
    # Made-up words, so that every text has many terms.
    texts = [" ".join(f"w{n}x{k}" for k in range(5_000)) for n in range(20)]
    batch = pd.DataFrame({"id": range(20), "toxic": False, "text": texts})
    parts = list(_terms(iter([batch])))
    assert [i for part in parts for i in part["id"]] == list(range(20))
    sizes = [sum(len(texts[i]) for i in part["id"]) for part in parts]
    assert len(parts) > 1 and max(sizes) <= TERM_CHARS <= 250_000


def test_toxicity_on_held_out_labels(spark, data_root, docs, empty):
    tables = [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]
    lexicon = learn_lexicon(*tables)
    judged = score_toxicity(tables[0], lexicon).join(tables[1], "doc_id").where(held_out("doc_id"))
    counts = {(r["toxic"], r["predicted"]): r["count"]
              for r in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.03 * counts[0, 0]
    none = learn_lexicon(docs, tables[1].limit(0))
    assert score_toxicity(docs, none).where("score > 0").count() == 0


def test_licenses_are_found_by_whole_notices(spark, docs):
    notices = [(r["license"], r["text"]) for r in known_notices(spark).collect()]
    hosts = [(i, f"{'filler word ' * (3 * i)}{text.upper()}!! more text follows here")
             for i, (_, text) in enumerate(notices)] + [(99, "license to drive a car in the city")]
    found = find_licenses(spark.createDataFrame(hosts, "doc_id int, text string"), known_notices(spark))
    named = {(r["doc_id"], r["license"]) for r in found.collect()}
    assert {(i, name) for i, (name, _) in enumerate(notices)} <= named
    assert not any(i == 99 for i, _ in named)
    assert find_licenses(docs, known_notices(spark)).count() == 0


def test_full_license_texts_and_identifier_lines(spark):
    full = {r["license"]: r["text"] for r in known_notices(spark).collect() if len(r["text"]) > 2000}
    assert {"Apache-2.0", "GPL-3.0", "MPL-2.0"} <= set(full)
    templates = spark.createDataFrame([*full.items()], "license string, text string")
    hosts = [(name, "some words before " * 200 + text) for name, text in full.items()]
    hosts += [("line", "// SPDX-License-Identifier: (MIT OR Apache-2.0 WITH LLVM-exception)\ncode")]
    found = find_licenses(spark.createDataFrame(hosts, "doc_id string, text string"), templates)
    named = {(r["doc_id"], r["license"]): r["containment"] for r in found.collect()}
    assert named == {(n, n): 1.0 for n in full} | {("line", "MIT"): 1.0, ("line", "Apache-2.0"): 1.0}


def test_license_shares_equal_those_of_all_shingles(spark):
    def shingles(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    draw = random.Random(17)
    notices = [(r["license"], r["text"]) for r in known_notices(spark).collect()
               if 120 < len(r["text"]) < 400]
    hosts = []
    for i in range(120):
        words = draw.choice(notices)[1].split()
        for _ in range(i % 3):
            words[draw.randrange(len(words))] = "changed"
        hosts.append((i, " ".join(["before"] * draw.randrange(40) + words + ["after"] * 9)))
    wanted = {}
    for i, text in hosts:
        for name, notice in notices:
            share = len(shingles(notice) & shingles(text)) / len(shingles(notice))
            if share >= 0.8:
                wanted[i, name] = max(share, wanted.get((i, name), 0))
    found = find_licenses(spark.createDataFrame(hosts, "doc_id int, text string"),
                          spark.createDataFrame(notices, "license string, text string"))
    assert {(r["doc_id"], r["license"]): r["containment"] for r in found.collect()} == wanted


def test_thousands_of_notices_in_one_document(spark):
    notices = {r["license"]: r["text"] for r in known_notices(spark).collect() if len(r["text"]) < 400}
    text = "".join(f"package {i} version {i}.0 {notices['ISC']} " for i in range(3200))
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string"),
                          known_notices(spark))
    assert [(r["license"], r["containment"]) for r in found.collect()] == [("ISC", 1.0)]


def test_archives_round_trip(spark, scratch_dir):
    long = "é\r\n\r\nWARC/1.1\r\n" * (SEGMENT_CHARS // 8)
    html = [None, "", "short", "short", "x" * 100, "x" * 100, "x" * 100, long, long, "ü" * 60]
    base = 2 ** 60 + 1          # beyond what a float holds exactly
    pages = spark.createDataFrame([(base + i, None if i == 4 else f"http://a/{i}", h, "z")
                                   for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string, digest string")
    path = scratch_dir + "/archive"
    write_archives(pages, path, "2024-01-01T00:00:00Z")
    first = {5: 4, 6: 4, 8: 7}
    assert {tuple(r) for r in read_archives(spark, path).collect()} == {
        (base + i, "revisit" if i in first else "response",
         base + first[i] if i in first else None, len((h or "").encode()),
         hashlib.sha256((h or "").encode()).hexdigest()) for i, h in enumerate(html)}
    files = [p.read_bytes() for p in Path(path).glob("part-*")]
    assert sum(len(list(parse_records(f))) for f in files) > len(html)


def test_empty_tables(spark, empty, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicate_groups(empty), remove_repeated_passages(empty),
                   pack_documents(empty, path, 2), assign_shards(empty, 3), find_secrets(empty),
                   score_toxicity(empty, Lexicon()), find_licenses(empty, known_notices(spark)),
                   find_benchmark_passages(empty, empty.withColumnRenamed("id", "item_id"))):
        assert result.count() == 0
    assert train_tagger(empty) is None
