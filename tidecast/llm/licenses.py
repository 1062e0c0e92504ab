"""License notices in documents, found by MinHash bands over windows, in SQL functions.

Texts are cut into overlapping windows of word shingles. Each shingle is hashed once, the
first bits of the hash name a bin, and the smallest hash of each bin is a band of its own.
A template lies in its windows piece by piece. With 4,096 bins for 16 shingles, a shingle
that both have is the smallest of its bin in 99.8 % of windows, so even a notice of a
single shingle is retrieved. Long templates are retrieved by a sample of their shingles.
Retrieved templates are confirmed by the exact share of their shingles that the surrounding
text holds. Lines with an SPDX identifier name their licenses themselves.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.expressions import least_per_bin, let, shingle_hashes

WINDOW = 16              # shingles; windows begin at every eighth
BAND_BITS = 12
CONTAINED = 0.8
REACH = 256              # shingles compared on both sides of a window, for long templates more
OPENING, SAMPLE = 8, 16  # shingles that retrieve a long template: its first and some others
SPDX = "SPDX-License-Identifier:"
_SEPARATORS = r"[^\p{L}\p{N}]+"

# Usual short notices and the opening words of license texts, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free "
                "Software Foundation, either version 3 of the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    *((name, f"under the terms of the GNU {kind}General Public License as published by the Free "
             f"Software Foundation, either version {version} of the License")
      for name, kind, version in (("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
                                  ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0 Universal"),
)
# Full texts, in files named by SPDX identifier.
FULL_TEXTS = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")


def known_notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as rows ``(license, text)``."""
    folder = files("tidecast.llm") / "license_texts"
    full = [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in FULL_TEXTS]
    return spark.createDataFrame([*NOTICES, *full], "license string, text string")


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Rows ``(<id_col>, license, containment, first_word)``: licenses named in documents.

    ``containment`` is the share of a template's five-word shingles (letters and digits,
    lower-cased) found around a window, at least 0.8; the best template of each license
    counts. ``first_word`` is the start of the first window in whose surroundings it is. ``templates`` has
    columns ``license`` and ``text`` and is a reference list that fits in memory. Licenses in
    SPDX identifier lines are found without a template, with a containment of 1. Repeated
    documents count once per id; null and empty texts have no license; other columns are
    ignored; without documents there are no rows.
    """
    hashed = templates.where(F.length("text") > 0).select(
        "license", shingle_hashes(F.col("text"), _SEPARATORS).alias("all"))
    sample = F.array_union(F.slice("all", 1, OPENING), F.slice(F.sort_array("wanted"), 1, SAMPLE))
    known = hashed.withColumn("wanted", F.array_distinct("all")).select(
        "license", "wanted", F.greatest(F.lit(REACH), (F.size("all") * 1.25).cast("int"))
        .alias("reach"), F.when(F.size("wanted") <= OPENING + SAMPLE, F.col("wanted"))
        .otherwise(sample).alias("keys"))
    # The reference list: a few shingles for each notice.
    wanted = sorted({h for row in known.select("keys").collect() for h in row["keys"]}) or [0]
    keys = F.array(*(F.lit(h).cast("bigint") for h in wanted))

    def bands(window: Column) -> Column:
        return let(F.sort_array(window), lambda w: least_per_bin(w, BAND_BITS))

    def hits(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes), F.lit(WINDOW // 2))
        return F.filter(F.transform(starts, lambda at: F.struct(at.alias("at"), F.array_intersect(
            bands(F.slice(hashes, at, F.lit(WINDOW))), keys).alias("bands"))),
            lambda hit: F.size(hit["bands"]) > 0)

    def with_hits(hashes: Column) -> Column:
        return let(hits(hashes), lambda found: F.array(F.struct(
            hashes.alias("hashes"), found.alias("hits"),
            F.array_distinct(F.flatten(found["bands"])).alias("bands"))))

    found = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(
        let(shingle_hashes(F.col(text_col), _SEPARATORS),
            lambda hashes: F.when(F.arrays_overlap(hashes, keys), with_hits(hashes)))).alias("text"))
    retrieved = found.select("id", "text.*").join(
        F.broadcast(known), F.arrays_overlap("bands", "keys"))
    checked = retrieved.select("id", "license", F.explode(_shares()).alias("place"))
    return (checked.select("id", "license", "place.share", "place.at")
            .where(F.col("share") >= CONTAINED)
            .union(_identifier_lines(docs, id_col, text_col)).groupBy("id", "license")
            .agg(F.max("share").alias("containment"), (F.min("at") - 1).alias("first_word"))
            .withColumnRenamed("id", id_col))


def _shares() -> Column:
    """Places ``(share, at)`` of a text where a retrieved template was looked for.

    Hits closer to the last place than half the template's reach belong to that place, whose
    surroundings are that much longer. So however often a notice is repeated, each shingle of
    the text is compared a few times only, and the text is never copied.
    """
    gap = F.col("reach") / 2
    own = F.filter("hits", lambda hit: F.arrays_overlap(hit["bands"], F.col("keys")))
    places = F.aggregate(own["at"], F.array().cast("array<int>"), lambda kept, at: F.when(
        F.coalesce(at < F.try_element_at(kept, F.lit(-1)) + gap, F.lit(False)), kept)
        .otherwise(F.concat(kept, F.array(at))))

    def share(at: Column) -> Column:
        start = F.greatest(at - F.col("reach"), F.lit(1))
        around = F.slice("hashes", start, (at + gap + F.col("reach")).cast("int") - start)
        return F.size(F.array_intersect("wanted", around)) / F.size("wanted")

    return F.transform(places, lambda at: F.struct(share(at).alias("share"), at.alias("at")))


def _identifier_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``(id, license, share, at)`` for each license that an SPDX identifier line names."""
    pieces = docs.where(F.col(id_col).isNotNull() & F.contains(F.col(text_col), F.lit(SPDX))).select(
        F.col(id_col).alias("id"), F.split(text_col, SPDX).alias("pieces"))
    lines = pieces.select("id", "pieces", F.posexplode("pieces").alias("k", "line")).where("k > 0")
    before = F.array_join(F.slice("pieces", F.lit(1), F.col("k")), SPDX)
    words = F.size(F.array_remove(F.split(before, _SEPARATORS), ""))
    name = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
    named = F.regexp_extract("line", rf"^[ \t(]*({name}(?:[ ()]+(?:AND|OR|WITH)[ ()]+{name})*)", 1)
    listed = F.split(F.regexp_replace(named, rf" +WITH +{name}", ""), r"[ ()]+(?:AND|OR)[ ()]+")
    return lines.select("id", F.explode(listed).alias("license"), F.lit(1.0).alias("share"),
                        (words + 1).alias("at")).where("license != ''")
