"""Secrets in text: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find assignments to telling names, access keys and long hexadecimal strings.
The random field tags every token of a text as beginning, inside or outside of a secret, by
its shape, whether it is a common word, the words around it and how code-like the text is.
It is trained on what the patterns find in a bounded sample and on the same places retold
in prose ("the password is ..."), and so also finds secrets that fit no pattern. Decoding is
by the Viterbi algorithm.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.expressions import in_share
from tidecast.llm.words import chunks
from tidecast.session import cut_lineage

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"""[^\s"'`=:,;|<>()\[\]{}]+|[=:]""")
WORD_REST = re.compile(r"\S*")
PIECE_CHARS = 1_000_000      # of a text are split into tokens at a time
REMEMBERED = 300_000         # distinct tokens that a worker keeps the numbers of
TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 1_000     # of each kind: with a secret, with digits, plain
WINDOW_BEFORE, WINDOW_AFTER = 10, 14
COMMON_WORDS = 50_000
KINDS_OF_CHARACTERS = [(mark, re.compile(characters).search) for mark, characters in (
    ("x", "[g-z]"), ("a", "[a-f]"), ("X", "[A-Z]"), ("9", r"\d"), (".", r"[^\w]|_"))]
SIZES = [next((n for n in (4, 8, 12, 16, 20, 32, 48) if length < n), 64) for length in range(49)]
PROSE_NAMES = ("password", "passwd", "passphrase", "passcode", "secret", "token", "key")
OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Pattern matches ``(kind, start, end)`` in order of start, then of kind."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def form(token: str, common: frozenset[str]) -> tuple[str, int, bool]:
    """The kinds of characters in a token, about how many it has, and whether it is common."""
    kinds = "".join([mark for mark, search in KINDS_OF_CHARACTERS if search(token)])
    return kinds, SIZES[min(len(token), 48)], token.lower() in common


def context_word(token: str | None) -> str:
    """What a token counts as beside others; None stands for the edge of a text."""
    if token is None:
        return "^"
    plain = len(token) < 16 and token.replace("_", "").isalpha()
    return token.lower() if plain or token in "=:" else "*"


def own_features(kinds: str, size: int, common: bool) -> tuple[list[str], str]:
    """Features of a token's form wherever it stands, and the one that holds in code-like texts."""
    return ["bias", f"kinds={kinds}", f"shape={kinds}{size}", f"common={common}",
            f"common={common},{kinds}"], f"code={kinds}{size}"


def features(tokens: list[str | None], code_like: bool, common: frozenset[str]) -> list[list[str]]:
    """Features of all tokens but the first two and the last, which are context only."""
    words = [context_word(t) for t in tokens]
    rows = []
    for i, token in enumerate(tokens[2:-1]):
        own, in_code = own_features(*form(token, common))
        rows.append([*own, *[in_code] * code_like, f"before={words[i + 1]}",
                     f"before2={words[i]},{words[i + 1]}", f"after={words[i + 3]}"])
    return rows


def is_code_like(text: str) -> bool:
    marks = text.count("=") + text.count("{") + text.count(";")
    return 100 * marks > len(text)


class RandomField:
    """A linear-chain conditional random field over the tags outside, begin and inside.

    The tokens before and after a chain count as outside.
    """

    def __init__(self, common: frozenset[str] = frozenset()):
        self.common = common
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((3, 3))
        self.steps[OUTSIDE, INSIDE] = -1e4       # a secret has to begin

    def score(self, names: list[str]) -> np.ndarray:
        return sum((self.weights[n] for n in names if n in self.weights), np.zeros(3))

    def fit(self, examples: list[tuple[list[list[str]], list[int]]], rounds: int = 8,
            rate: float = 0.3, together: int = 32) -> RandomField:
        """Raise the likelihood of the tags by adaptive gradient steps over a few chains each."""
        names = {f: i for i, f in enumerate(dict.fromkeys(
            f for rows, _ in examples for row in rows for f in row), 2)}
        length = max(len(rows) for rows, _ in examples)
        width = max(len(row) for rows, _ in examples for row in rows)
        # Place 0 stands for no feature, place 1 for a token behind the end, which is outside.
        held = np.zeros((len(examples), length, width), np.int64)
        held[:, :, 0] = 1
        tags = np.full((len(examples), length), OUTSIDE)
        for chain, (rows, own) in enumerate(examples):
            tags[chain, :len(own)] = own
            for at, row in enumerate(rows):
                held[chain, at, :len(row)] = [names[f] for f in row]
        weights, size = np.zeros((len(names) + 2, 3)), np.full((len(names) + 2, 3), 1e-2)
        step_size = np.full((3, 3), 1e-2)
        for _ in range(rounds):
            for start in range(0, len(examples), together):
                part = slice(start, start + together)
                weights[:2] = [[0, 0, 0], [50, 0, 0]]
                single, double = self._marginals(weights[held[part]].sum(axis=2))
                places, where = np.unique(held[part], return_inverse=True)
                change = np.zeros((len(places), 3))
                np.add.at(change, where.reshape(held[part].shape),
                          (np.eye(3)[tags[part]] - single)[:, :, None])
                change -= 1e-3 * weights[places]
                size[places] += change ** 2
                weights[places] += rate * change / np.sqrt(size[places])
                path = np.pad(tags[part], ((0, 0), (1, 1)), constant_values=OUTSIDE)
                change = -double
                np.add.at(change, (path[:, :-1], path[:, 1:]), 1)
                step_size += change ** 2
                self.steps += rate * change / np.sqrt(step_size)
                self.steps[OUTSIDE, INSIDE] = -1e4
        self.weights = dict(zip(names, weights[2:]))
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of some chains, and their summed probabilities of pairs of tags,
        by the forward-backward algorithm."""
        def shares(x: np.ndarray) -> np.ndarray:
            return x / x.sum(axis=-1, keepdims=True)

        length, moves = scores.shape[1], np.exp(self.steps)
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(scores), np.empty_like(scores)
        ahead[:, 0], back[:, -1] = shares(moves[OUTSIDE] * local[:, 0]), moves[:, OUTSIDE]
        for i in range(1, length):
            ahead[:, i] = shares(ahead[:, i - 1] @ moves * local[:, i])
        for i in range(length - 2, -1, -1):
            back[:, i] = shares((local[:, i + 1] * back[:, i + 1]) @ moves.T)
        pairs = ahead[:, :-1, :, None] * moves * (local * back)[:, 1:, None, :]
        double = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        single = shares(ahead * back)
        double[OUTSIDE] += single[:, 0].sum(axis=0)
        double[:, OUTSIDE] += single[:, -1].sum(axis=0)
        return single, double

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of a chain (Viterbi)."""
        sure = self._surely_outside(scores)
        tags = np.full(len(scores), OUTSIDE)
        unsure = np.flatnonzero(~sure)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
            if len(run):
                tags[run] = self._best_path(scores[run[0]:run[-1] + 1])
        return tags

    def _surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that are outside on the best path: no run around them is worth a secret.

        ``gain`` is the most that a token can add to a run of other tags, compared with being
        outside, and ``ends`` what entering and leaving the run adds. The best run around each
        token follows from running sums and their extremes so far.
        """
        step, among = self.steps, self.steps[BEGIN:, BEGIN:].max()
        gain = scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] + among - step[OUTSIDE, OUTSIDE]
        ends = step[OUTSIDE, BEGIN] + step[BEGIN:, OUTSIDE].max() - among - step[OUTSIDE, OUTSIDE]
        total = np.concatenate([[0.0], gain.cumsum()])
        lowest = np.minimum.accumulate(total[:-1])
        highest = np.maximum.accumulate(total[:0:-1])[::-1]
        return highest - lowest + ends < -1e-6

    def _best_path(self, scores: np.ndarray) -> list[int]:
        best, came = self.steps[OUTSIDE] + scores[0], []
        for score in scores[1:]:
            paths = best[:, None] + self.steps
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        tags = [int((best + self.steps[:, OUTSIDE]).argmax())]
        for origin in reversed(came):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]


class _Codes(dict):
    """Numbers of tokens: of a token's form, and of the word that it is to its neighbours."""

    def __init__(self, common: frozenset[str], words: dict[str, int]):
        self.common, self.words, self.forms = common, words, {None: 0}

    def __missing__(self, token: str | None) -> int:
        own = None if token is None else form(token, self.common)
        code = (self.forms.setdefault(own, len(self.forms)) * len(self.words)
                + self.words.get(context_word(token), 0))
        self[token] = code
        return code


class Tagger:
    """Tags whole batches of texts by a random field, looking at each distinct token once."""

    def __init__(self, field: RandomField):
        self.field = field
        named = {}
        for name in field.weights:
            kind, _, value = name.partition("=")
            named.setdefault(kind, {})[value] = name
        pairs = {tuple(value.split(",")): name for value, name in named.get("before2", {}).items()}
        words = {*named.get("before", ()), *named.get("after", ()), *(w for p in pairs for w in p)}
        self.words = {"": 0} | {w: i for i, w in enumerate(sorted(words), 1)}
        self.before, self.after = (np.array([field.score([f"{side}={w}"]) for w in self.words])
                                   for side in ("before", "after"))
        keys = np.array([self.words[a] * len(self.words) + self.words[b] for a, b in pairs], np.int64)
        order = keys.argsort()
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_weights = np.array([field.score([n]) for n in pairs.values()]).reshape(-1, 3)[order]
        self.codes = _Codes(field.common, self.words)

    def _look_up(self, tokens: list[str | None]) -> np.ndarray:
        return np.fromiter(map(self.codes.__getitem__, tokens), np.int64, len(tokens))

    def scores(self, codes: np.ndarray, code_like: np.ndarray) -> np.ndarray:
        """Scores of the tags of each token but the first two and the last."""
        forms = np.zeros((2, len(self.codes.forms), 3))
        forms[:, 0, OUTSIDE] = 1e4               # the edge of a text
        for own, at in self.codes.forms.items():
            if own:
                always, in_code = own_features(*own)
                forms[0, at] = self.field.score(always)
                forms[1, at] = self.field.score([*always, in_code])
        form_of, word = np.divmod(codes, len(self.words))
        out = forms[code_like[2:-1].astype(np.int64), form_of[2:-1]]
        out += self.before[word[1:-2]]
        out += self.after[word[3:]]
        keys = word[:-3] * len(self.words) + word[1:-2]
        place = np.searchsorted(self.pair_keys, keys)
        seen = np.flatnonzero(self.pair_keys[place] == keys)
        out[seen] += self.pair_weights[place[seen]]
        return out

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Secrets in each text. Every token is tagged; a text's edges count as outside."""
        if len(self.codes) > REMEMBERED:
            self.codes = _Codes(self.field.common, self.words)
        parts, sizes = [self._look_up([None, None])], []
        for text in texts:
            before = len(parts)
            parts += [self._look_up(piece) for piece in token_pieces(text)]
            sizes.append(sum(map(len, parts[before:])) + 2)
            parts.append(parts[0])
        code_like = np.repeat([False, *map(is_code_like, texts)], [2, *sizes])
        tags = self.field.decode(self.scores(np.concatenate(parts), code_like))
        ends, found = np.cumsum(sizes), [[] for _ in texts]
        tagged = np.flatnonzero(tags != OUTSIDE)
        owners = np.searchsorted(ends, tagged, side="right")
        for one in np.unique(owners):
            own = tagged[owners == one]
            found[one] = _spans(texts[one], own - (ends[one] - sizes[one]), tags[own])
        return found


def token_pieces(text: str) -> Iterator[list[str]]:
    """The tokens of a text, in lists of bounded size."""
    start = 0
    while start < len(text):
        end = WORD_REST.match(text, min(start + PIECE_CHARS, len(text))).end()
        yield TOKEN.findall(text, start, end)
        start = end


def _spans(text: str, places: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans of the secrets whose tokens stand at ``places``."""
    found, tokens, at = [], TOKEN.finditer(text), 0
    for place, tag in zip(places.tolist(), tags):
        token = next(islice(tokens, place - at, None))
        at = place + 1
        if tag == BEGIN:
            found.append(["tagged", *token.span()])
        else:
            found[-1][2] = token.end()
    return [tuple(s) for s in found]


def train_tagger(docs: DataFrame, text_col: str = "text") -> RandomField | None:
    """Train on windows of 24 tokens from at most about 20,000 documents, tagged by the patterns.

    Up to 1,000 windows of each kind are used (with a secret, with digits, plain), chosen by
    a hash of their text. The 50,000 words that most documents of the sample have, if more than
    one, count as common. Returns None if no document of the sample has a secret.
    """
    share = TRAINING_DOCUMENTS / max(1, docs.count())
    sample = docs.select(F.col(text_col).alias("text")).where(in_share(F.col("text"), share))
    seen = cut_lineage(sample.mapInPandas(
        _examples, "kind string, tokens array<string>, tags array<int>, code_like boolean, n bigint"))
    windows = {kind: seen.where(F.col("kind") == kind).drop("n").distinct()
               .orderBy(F.xxhash64("tokens"), "tokens").limit(TRAINING_WINDOWS).collect()
               for kind in ("secret", "digits", "plain")}
    if not windows["secret"]:
        return None
    counted = (seen.where("kind = 'word'").groupBy(F.col("tokens")[0].alias("word"))
               .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "word")
               .limit(COMMON_WORDS).collect())
    common = frozenset(row["word"] for row in counted)
    draw = random.Random(1)
    examples = [(features(r["tokens"], r["code_like"], common), r["tags"][2:-1])
                for kind in windows.values() for r in kind]
    # Half of the secrets hide the telling names, so that shape and punctuation count by themselves.
    for rows, _ in examples[:len(windows["secret"]):2]:
        rows[:] = [[f for f in row if not f.startswith("before2")] for row in rows]
    words = sorted(w for w in common if 3 < len(w) < 9)
    for row in windows["secret"]:
        examples += [(features(tokens, False, common), tags[2:-1])
                     for tokens, tags in retold(row["tokens"], row["tags"], words, draw)]
    draw.shuffle(examples)
    return RandomField(common).fit(examples)


def retold(tokens: list[str | None], tags: list[int], words: list[str],
           draw: random.Random) -> Iterator[tuple[list[str | None], list[int]]]:
    """An assignment in the form of prose, with what is a secret there and what is not.

    "The password is" is followed by the secret, by two words written as one (a secret, too)
    and by a common word (none). After any other word than a telling name nothing is a secret.
    """
    at = tags.index(BEGIN)
    end = next((i for i in range(at + 1, len(tags)) if tags[i] != INSIDE), len(tags))
    if tokens[at - 1] not in ("=", ":") or len(words) < 2 or end == len(tags):
        return
    one, other = draw.choice(words), draw.choice(words)
    for name, value, tag in ((draw.choice(PROSE_NAMES), tokens[at], BEGIN),
                             (draw.choice(PROSE_NAMES), one + other, BEGIN),
                             (draw.choice(PROSE_NAMES), one, OUTSIDE),
                             (one, other + one, OUTSIDE)):
        yield [*tokens[:at - 2], name, "is", value, *tokens[end:]], [*tags[:at], tag, *tags[end:]]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows around all secrets of each text, one with digits and one plain window beside
    them, and in how many texts each word occurs."""
    for batch in batches:
        rows, texts_with = [], Counter()
        for text in filter(None, batch["text"]):
            code_like, inside = is_code_like(text), np.zeros(len(text) + 1, bool)
            for kind, start, end in pattern_spans(text):
                if kind == "assign":
                    start = ASSIGN.match(text, start).start(1)
                inside[start:end] = True
            found = [(m[0], m.start()) for m in TOKEN.finditer(text)]
            if not found:
                continue
            tokens = [None, None, *(t for t, _ in found), None]
            hit = np.concatenate([[False] * 2, inside[[at for _, at in found]], [False]])
            tags = np.where(hit, np.where(np.roll(hit, 1), INSIDE, BEGIN), OUTSIDE)
            texts_with.update({t.lower() for t, _ in found if t.isalpha()})

            def window(kind: str, at: int) -> None:
                part = slice(max(0, at - WINDOW_BEFORE), at + WINDOW_AFTER)
                if tags[part][2:-1].any() == (kind == "secret"):
                    rows.append((kind, tokens[part], tags[part].tolist(), code_like, 1))

            for at in np.flatnonzero(tags == BEGIN):
                window("secret", at)
            pick = zlib.crc32(text.encode())
            window("plain", 2 + pick % len(found))
            digits = [i for i, (t, _) in enumerate(found, 2) if not t.isalpha() and t not in "=:"
                      and not hit[i]]
            if digits:
                window("digits", digits[pick % len(digits)])
        rows += [("word", [word], None, None, n) for word, n in texts_with.items()]
        yield pd.DataFrame(rows, columns=["kind", "tokens", "tags", "code_like", "n"])


def spans_of(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern matches, and these with what the tagger finds apart from them."""
    texts = [text or "" for text in texts]
    base = [pattern_spans(text) for text in texts]
    more = tagger.find(texts) if tagger else [[] for _ in texts]
    return [(known, in_order(known + [s for s in added if not any(
        s[1] < end and start < s[2] for _, start, end in known)])) for known, added in zip(base, more)]


def find_secrets(docs: DataFrame, field: RandomField | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, base, spans)``, one per document.

    ``base`` lists the pattern matches, ``spans`` these and the ones that the random field
    adds (kind ``tagged``), each as ``(kind, start, end)`` in code points, end exclusive.
    Null and empty texts have none. Other columns are ignored; repeated rows give equal
    results; an empty table gives no rows.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(field) if field else None
        for batch in batches:
            for part in chunks(batch):
                rows = [(one, *([{"kind": k, "start": a, "end": b} for k, a, b in x] for x in both))
                        for one, both in zip(part["id"], spans_of(part["text"].tolist(), tagger))]
                yield pd.DataFrame(rows, columns=["id", "base", "spans"])

    kind = "array<struct<kind string, start bigint, end bigint>>"
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        find, f"id bigint, base {kind}, spans {kind}").withColumnRenamed("id", id_col)


def mask_secrets(text: str, spans: list[Span], mask: str = "[SECRET]") -> str:
    """``text`` with every span replaced; overlapping spans share one mask."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(text: Column, field: RandomField | None = None) -> Column:
    """Column with every secret replaced by a mask; null stays null."""
    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tagger = Tagger(field) if field else None
        for texts in batches:
            yield pd.Series([
                mask_secrets(one, spans) if spans else one
                for part in chunks(texts.to_frame("text"))
                for one, (_, spans) in zip(part["text"], spans_of(part["text"].tolist(), tagger))],
                dtype=object)

    return mask(text)
