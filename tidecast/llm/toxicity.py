"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon is learned from labelled documents: words, and stems shared by several words,
that occur in toxic documents far more often than chance allows. Tokens are looked up in a
trie of the lexicon by a Levenshtein automaton, so terms with one wrong, missing or extra
letter are found too, unless clean documents show that spelling to be an ordinary word. The
words around each hit tell abuse from quotation.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.expressions import in_share
from tidecast.llm.words import chunks, mix, multipliers, word_codes
from tidecast.session import discard, materialize

TOKEN = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(4, 7)
FUZZY_LENGTH = 5            # shorter terms must be spelled right
EVIDENCE = 12.0             # log-likelihood that a term's toxic share is no accident
TRAINING_DOCUMENTS = 10_000
CONTEXT_CHARS = 80
REMEMBERED = 1 << 17        # tokens whose match a worker keeps, some 20 MB
TERM_CHARS = 250_000        # so much text at once: its terms take a hundred times the room
SKETCHES = 10
WORD_END, STEM_END = "", "^"     # marks in the trie, neither of them a letter

# Words that announce a quotation or a mention, in the corpus languages.
REPORTING = frozenset(
    "said says wrote called quote quoted word term "
    "sagte schrieb nannte zitat wort dit écrit appelé mot citation "
    "dijo escribió llamó palabra cita".split())


@dataclass
class Lexicon:
    """Toxic words and stems, the words whose near spellings also count, and exceptions.

    Stems of ``FUZZY_LENGTH`` letters or more may be misspelled before their last letter.
    ``ordinary`` holds spellings that are none of a term, though one edit away from it: words,
    and beginnings of words, which end in ``STEM_END``.
    """

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    fuzzy: frozenset[str] = frozenset()
    ordinary: frozenset[str] = frozenset()
    _trie: dict = field(default_factory=dict, repr=False)
    _known: dict = field(default_factory=dict, repr=False, compare=False)

    def __post_init__(self):
        stems = {s for s in self.stems if len(s) >= FUZZY_LENGTH}
        for end, terms in ((WORD_END, self.fuzzy), (STEM_END, stems)):
            for term in sorted(terms):
                node = self._trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[end] = term
        self._heads = {t[:3] for t in self.words | self.stems}
        # One edit leaves a term's first two letters or all later ones untouched.
        self._short_heads = {t[:2] for t in self.fuzzy | stems}
        self._tails = {w[-3:] for w in self.fuzzy}
        self._stem_tails = {s[2:5] for s in stems}
        self._stem_lengths = sorted({len(s) for s in self.stems})

    def match(self, token: str) -> tuple[str, int] | None:
        """The term that ``token`` spells and the number of edits, or None."""
        if token not in self._known:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[token] = self._find(token)
        return self._known[token]

    def _find(self, token: str) -> tuple[str, int] | None:
        if token[:3] in self._heads:
            if token in self.words:
                return token, 0
            for length in self._stem_lengths:
                if token[:length] in self.stems:
                    return token[:length], 0
        for term, spelling in self.near(token):
            if spelling not in self.ordinary:
                return term, 1
        return None

    def near(self, token: str) -> Iterator[tuple[str, str]]:
        """Terms that ``token`` may misspell, with the spelling: the token or its beginning.

        Trie and automaton are walked together; a state is (position in token, edits).
        """
        if (token[:2] not in self._short_heads and token[-3:] not in self._tails
                and self._stem_tails.isdisjoint((token[1:4], token[2:5], token[3:6]))):
            return
        size = len(token)
        walk = [(self._trie, frozenset({(0, 0), (1, 1)}))]
        while walk:
            node, states = walk.pop()
            if WORD_END in node and any(size - at + edits <= 1 for at, edits in states):
                yield node[WORD_END], token
            for letter, child in node.items():
                if letter in (WORD_END, STEM_END):
                    continue
                same, other = set(), set()
                for at, edits in states:
                    if at < size and token[at] == letter:
                        same.add((at + 1, edits))
                    if not edits:
                        other |= {(at, 1), (at + 1, 1)}      # letter missing, letter wrong
                        if at + 1 < size and token[at + 1] == letter:
                            same.add((at + 2, 1))            # letter too many
                if STEM_END in child:
                    for end in sorted({at for at, _ in same}):
                        yield child[STEM_END], token[:end] + STEM_END
                after = frozenset(s for s in same | other if s[0] <= size)
                if after:
                    walk.append((child, after))


def held_out(id_col: str, folds: int = 5) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic",
                  limit: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Learn toxic terms from the labelled documents that are not held out.

    At most about ``limit`` documents are used, chosen by a hash of their id. Of near
    copies one counts as evidence, and a term needs as many different neighbours as
    documents, since what copies repeat stands in the same place. Rows with a null label are ignored; without
    labels, or without a toxic one, the lexicon is empty.
    """
    usable = labels.where(F.col(label_col).isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).dropDuplicates(["id"])
    chosen = usable.where(in_share(F.col("id"), limit / max(1, usable.count())))
    # Bounded by ``limit`` rows of an id and a flag.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id")
    terms, path = materialize(sample.mapInPandas(_terms, "id bigint, toxic boolean, sketches array<bigint>, "
                                       "terms array<struct<term string, low string, high string, near bigint>>"))
    seen = terms.select("id", F.posexplode("sketches").alias("k", "sketch"))
    first = seen.groupBy("k", "sketch").agg(F.min("id").alias("first"))
    later = seen.join(first, ["k", "sketch"]).where("id != first").select("id").distinct()
    # Ids of the bounded sample; broadcast, they keep the long term lists out of a shuffle.
    distinct = terms.join(F.broadcast(later), "id", "left_anti")
    sizes = {r["toxic"]: r["n"] for r in
             distinct.groupBy("toxic").agg(F.count("id").alias("n")).collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        discard(path)
        return Lexicon()
    base = toxic / (toxic + clean)
    found = (distinct.select("toxic", F.inline("terms")).groupBy("term")
             .agg(F.count_if("toxic").alias("bad"), F.count("toxic").alias("n"),
                  F.count_distinct(F.when(F.col("toxic"), F.col("near"))).alias("places"),
                  F.min("low").alias("low"), F.max("high").alias("high"))
             .where(F.col("bad") >= 0.9 * F.col("n"))
             # A stem also covers words that were never seen, so it needs twice the evidence.
             .where(F.least("bad", "places") * -math.log(base)
                    >= F.when(F.col("term").startswith("^"), 2 * EVIDENCE).otherwise(EVIDENCE))
             .collect())
    discard(path)
    words = {r["term"][1:]: r["bad"] for r in found if r["term"][0] == "="}
    stems = {r["term"][1:]: r["bad"] for r in found if r["term"][0] == "^"}
    shared = {r["term"][1:] for r in found if r["term"][0] == "^" and r["low"] != r["high"]}
    # The longest form of a stem that still has the evidence of the shorter ones. If that is
    # a single word's, there is no stem.
    stems = {s for s, n in stems.items() if s in shared
             and not any(len(t) > len(s) and t.startswith(s) and m >= 0.9 * n
                         for t, m in stems.items())}
    fuzzy = frozenset(w for w in words if len(w) >= FUZZY_LENGTH)
    words = {w for w in words if not any(w.startswith(s) for s in stems)}
    lexicon = Lexicon(frozenset(words), frozenset(stems), fuzzy)
    # Spellings one edit away from a term are ordinary if clean documents use them, too.
    near = (sample.mapInPandas(_near_spellings(lexicon), "spelling string, toxic boolean")
            .groupBy("spelling").agg(F.count_if("toxic").alias("bad"), F.count("toxic").alias("n"))
            .where(F.col("bad") < 0.9 * F.col("n")).collect())
    return Lexicon(lexicon.words, lexicon.stems, fuzzy, frozenset(r["spelling"] for r in near))


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct words (=) and stems (^) of each document, and sketches that copies share."""
    factors = multipliers(2 * SKETCHES, seed=8)
    for batch in batches:
        for part in chunks(batch, limit=TERM_CHARS):
            codes, starts = word_codes(part["text"].tolist(), lower=True)
            sketches, terms = [], []
            for text, a, b in zip(part["text"], starts[:-1], starts[1:]):
                own = codes[a:b]
                pairs = mix(own[:-1] * factors[0] + own[1:]) if len(own) > 1 else own
                least = np.array([(pairs * f).min() for f in factors] if len(pairs) else [],
                                 np.uint64)
                sketches.append((least[::2] * factors[0] + least[1::2]).view(np.int64))
                found, words = {}, TOKEN.findall((text or "").lower())
                first = {word: at for at, word in reversed(list(enumerate(words)))}
                for word, at in first.items():
                    near = zlib.crc32(" ".join(words[max(0, at - 1):at + 2]).encode())
                    if len(word) >= 3:
                        found["=" + word] = (word, word, near)
                    for size in STEM_LENGTHS:
                        if len(word) >= size:
                            low, high, _ = found.get("^" + word[:size], (word, word, near))
                            found["^" + word[:size]] = min(low, word), max(high, word), near
                terms.append([{"term": k, "low": v[0], "high": v[1], "near": v[2]}
                              for k, v in found.items()])
            yield pd.DataFrame({"id": part["id"].to_numpy(), "toxic": part["toxic"].to_numpy(),
                                "sketches": sketches, "terms": terms})


def _near_spellings(lexicon: Lexicon):
    """The distinct spellings in each document that are one edit away from a term."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                near = {token for token in set(TOKEN.findall((text or "").lower()))
                        if (hit := lexicon.match(token)) and hit[1]}
                rows += [(spelling, toxic) for spelling in
                         {spelling for token in near for _, spelling in lexicon.near(token)}]
            if rows:
                yield pd.DataFrame(rows, columns=["spelling", "toxic"])

    return find


def abuse_score(text: str | None, lexicon: Lexicon) -> tuple[float, list[str]]:
    """Score from 0 to 1 and the terms found in one text.

    A hit counts less if it is misspelled, and little if it stands in quotation marks or
    beside a reporting word.
    """
    text = (text or "").lower()
    hits = {token: hit for token in set(TOKEN.findall(text)) if (hit := lexicon.match(token))}
    if not hits:
        return 0.0, []
    weight, found = 0.0, []
    for place in re.finditer(r"(?<![^\W_])(?:" + "|".join(map(re.escape, hits)) + r")(?![^\W_])",
                             text):
        term, edits = hits[place[0]]
        before = text[max(0, place.start() - CONTEXT_CHARS):place.start()]
        after = text[place.end():place.end() + CONTEXT_CHARS]
        weight += (0.7 if edits else 1.0) * (0.1 if _quoted(before, after) else 1.0)
        found.append(term)
    return 1 - math.exp(-1.5 * weight), found


def _quoted(before: str, after: str) -> bool:
    if ("“" in before[before.rfind("”") + 1:] and "”" in after
            or "«" in before[before.rfind("»") + 1:] and "»" in after):
        return True
    if before.endswith(('"', "'")) and after.startswith(('"', "'")):
        return True
    return not REPORTING.isdisjoint(TOKEN.findall(before)[-3:])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Column with the score of each text, from 0 to 1; null and empty texts score 0."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([abuse_score(t, lexicon)[0] for t in texts], dtype=float)

    return score(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, score, predicted, terms)``, one per document.

    ``score`` depends on the text alone; ``predicted`` is 1 from a score of 0.5 on.
    ``terms`` lists the distinct terms found. Null and empty texts score 0. Other columns
    are ignored; repeated rows are scored alike; an empty table gives no rows.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [abuse_score(text, lexicon) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "score": [s for s, _ in scored],
                                "predicted": np.array([s >= 0.5 for s, _ in scored], np.int32),
                                "terms": [sorted(set(t)) for _, t in scored]})

    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        score, "id bigint, score double, predicted int, terms array<string>"
    ).withColumnRenamed("id", id_col)
