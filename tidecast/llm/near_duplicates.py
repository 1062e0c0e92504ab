"""Near-duplicate documents by an LSH forest of MinHash signatures.

Every text becomes the set of its word shingles. A forest holds several trees; in each, a
text is a path of MinHash values, and texts sharing a path of the tree's depth are
neighbours. The number of trees follows from the depth and the similarity, so that a link
at the very threshold is missed with a probability below ``MISS``. Neighbouring texts form
regions, and inside a region links are confirmed on the full shingle sets.

Only one text of each group of equal sets enters the forest. A crowded region is dealt into
blocks of bounded size, so no region has to fit one task. Texts are first compared inside
their block and with the region's first text, which unites a large group of copies. Only
texts left outside of the region's largest group then meet the other blocks, so the work on
copies grows with their number, not its square, and no link is given up. Tasks return a
spanning forest of the links found, never all pairs, which is enough for the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.components import connected_components
from tidecast.llm.membership import with_possible_member
from tidecast.llm.words import chunks, mix, multipliers, shingle_sets
from tidecast.session import cut_lineage

DEPTH = 6
MISS = 1e-6
BLOCK_CHARS = 8_000_000
BLOCK_TEXTS = 4_000


def tree_count(percent: int, depth: int = DEPTH, miss: float = MISS) -> int:
    """Trees needed to miss a link of ``percent`` similarity with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** depth))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, n_shingles, component_id, kept)``, one per document.

    Texts are linked if their sets of ``shingle_words``-word shingles (ASCII letters
    lower-cased) have a Jaccard similarity of at least ``percent`` per cent.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the document
    that has it. A text with fewer words than a shingle is its own single shingle; a null
    text or one without words is linked with nothing. Ids must be unique integers; other
    columns are ignored, whatever their names. An empty table gives no rows.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(texts.mapInPandas(
        _signer(shingle_words, percent),
        "id bigint, chars bigint, n_shingles bigint, digest binary, paths array<bigint>"))
    sets = (signed.where("n_shingles > 0").groupBy("digest")
            .agg(F.min("id").alias("first"), F.first("paths").alias("paths")))
    placed = sets.select(F.col("first").alias("id"), F.explode("paths").alias("path"))
    heads = (placed.groupBy("path").agg(F.min("id").alias("head"), F.count("id").alias("n"))
             .where("n > 1").drop("n"))
    neighbours = placed.join(heads, "path").where("id != head").select("id", "head").distinct()
    regions = connected_components(neighbours, "id", "head")
    sizes = signed.select("id", "chars")
    groups = _confirmed(texts, regions.join(sizes, F.col("node") == F.col("id")).drop("node"),
                        shingle_words, percent)
    firsts = sets.select("digest", "first").join(
        groups, F.col("first") == F.col("node"), "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "first").alias("component"))
    found = signed.join(firsts, F.col("digest") == F.col("of"), "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles",
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _signer(size: int, percent: int):
    """Shingle count, set digest and tree paths of each text of a batch."""
    trees = tree_count(percent)
    factors = multipliers(trees * DEPTH, seed=1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        for batch in batches:
            for part in chunks(batch):
                sets = list(shingle_sets(part["text"].tolist(), size))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                paths = np.zeros((len(full), trees), np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    begins = np.concatenate([[0], sizes[full].cumsum()[:-1]])
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(flat * factor, begins)
                        paths[:, k // DEPTH] = mix(paths[:, k // DEPTH] + least + np.uint64(k))
                rows = [None] * len(sets)
                for at, row in zip(full, paths.view(np.int64)):
                    rows[at] = row
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n_shingles": sizes,
                    "chars": part["text"].str.len().fillna(0).astype(np.int64),
                    "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s)
                               else None for s in sets],
                    "paths": rows})

    return sign


def _confirmed(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows ``(node, component)``: the groups that similar texts of each region form.

    ``members`` holds ``(component, id, chars)``, a region being named by its first text.
    """
    blocks = F.greatest(F.ceil(F.sum("chars") / BLOCK_CHARS), F.ceil(F.count("id") / BLOCK_TEXTS))
    crowd = members.groupBy("component").agg(blocks.alias("blocks"))
    dealt = members.join(crowd, "component").withColumn("block", F.explode(F.expr(
        "if(id = component, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))")))
    links = _links(texts, dealt.select(
        F.xxhash64("component", "block").alias("meeting"), "id", F.col("id").alias("label")),
        size, percent)
    groups = connected_components(links, "label", "linked")
    crowded = cut_lineage(crowd.where("blocks > 1"))
    if crowded.isEmpty():
        return groups

    labelled = (members.join(crowded.select("component"), "component")
                .join(groups.toDF("node", "label"), F.col("id") == F.col("node"), "left")
                .withColumn("label", F.coalesce("label", "id")).drop("node"))
    largest = (labelled.groupBy("component", "label").agg(F.count("id").alias("n"))
               .groupBy("component").agg(F.max(F.struct("n", "label"))["label"].alias("largest")))
    split = labelled.join(largest, "component").withColumn("apart", F.col("label") != F.col("largest"))
    counts = split.groupBy("component", "apart").agg(blocks.alias("blocks"))
    counts = counts.groupBy("component").agg(
        F.max(F.when(F.col("apart"), F.col("blocks"))).alias("outer"),
        F.max(F.when(~F.col("apart"), F.col("blocks"))).alias("inner")).where("outer > 0")
    # Texts outside of the largest group meet all blocks; those in it only the ones outside.
    met = split.join(counts, "component").withColumn("own", F.expr(
        "if(apart, pmod(xxhash64(id), outer), outer + pmod(xxhash64(id), inner))")).withColumn(
        "other", F.explode(F.expr(
            "filter(sequence(0L, if(apart, outer + inner, outer) - 1), b -> b != own)")))
    more = _links(texts, met.select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
        .alias("meeting"), "id", "label"), size, percent)
    return connected_components(groups.toDF("label", "linked").union(more), "label", "linked")


def _links(texts: DataFrame, seats: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(label, linked)`` between the labels of similar texts that meet.

    ``seats`` holds ``(meeting, id, label)``; texts of one label are known to be one group.
    """
    seats = cut_lineage(seats)
    near = with_possible_member(texts, "id", seats, "id", "near").where("near").drop("near")
    spread = seats.join(near, "id").drop("id").repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "meeting")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for labels, sets in _meetings(batches, size):
            found = pd.DataFrame({"label": labels, "linked": spanning_heads(labels, sets, percent)})
            yield found[found["label"] != found["linked"]].drop_duplicates()

    return spread.sortWithinPartitions("meeting", "label").mapInPandas(
        link, "label bigint, linked bigint")


def _meetings(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, list]]:
    """Labels and shingle sets of each run of rows with equal ``meeting``."""
    current, labels, sets = None, [], []
    for batch in batches:
        for part in chunks(batch):
            for meeting, label, own in zip(part["meeting"], part["label"],
                                           shingle_sets(part["text"].tolist(), size)):
                if meeting != current and labels:
                    yield np.array(labels, np.int64), sets
                    labels, sets = [], []
                current = meeting
                labels.append(label)
                sets.append(own)
    if labels:
        yield np.array(labels, np.int64), sets


def spanning_heads(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest label of the group that similar sets form.

    Sets with equal labels are in one group from the start. Two sets similar enough share one
    of their rarest shingles, so only sets that do are compared, and none that are already in
    one group.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    begins = np.concatenate([[0], sizes.cumsum()])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((codes, seen[codes], owner))
    place = np.arange(len(codes)) - begins[owner]
    rare = place < (sizes - -(-percent * sizes // 100) + 1)[owner]
    rare &= seen[codes[order]] > 1
    rare_codes, rare_owner = codes[order][rare], owner[rare]
    rare_begins = np.searchsorted(rare_owner, np.arange(len(sets) + 1))

    group, shared = np.unique(labels, return_inverse=True)[1], {}
    marked = np.zeros(len(seen), bool)
    for one in range(len(sets)):
        keys = rare_codes[rare_begins[one]:rare_begins[one + 1]].tolist()
        near = [shared[k] for k in keys if k in shared]
        for k in keys:
            shared.setdefault(k, []).append(one)
        if not near:
            continue
        others = np.unique(np.concatenate([np.array(x[:-1] if x[-1] == one else x, np.int64)
                                           for x in near]))
        fits = ((100 * np.minimum(sizes[others], sizes[one])
                 >= percent * np.maximum(sizes[others], sizes[one])))
        others = others[fits]
        own = codes[begins[one]:begins[one + 1]]
        marked[own] = True
        step = 1
        while len(others := others[group[others] != group[one]]):
            tried, others = others[:step], others[step:]
            common = np.add.reduceat(
                marked[np.concatenate([codes[begins[o]:begins[o + 1]] for o in tried])],
                np.concatenate([[0], sizes[tried].cumsum()[:-1]]), dtype=np.int64)
            for other in tried[100 * common >= percent * (sizes[tried] + sizes[one] - common)]:
                group[group == group[other]] = group[one]
            step = min(2 * step, 256)
        marked[own] = False
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, labels)
    return least[group]
