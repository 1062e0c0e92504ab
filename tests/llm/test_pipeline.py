"""The cleaning and packing pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "id string, component string")


def write_tables(spark, folder: str, documents: list, labels: list, benchmark: list) -> None:
    for name, rows, schema in (("documents", documents, SCHEMA),
                               ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_out_its_own_kind(spark, scratch_dir):
    draw = random.Random(8)

    def prose(count: int = 60) -> list[str]:
        return [f"w{draw.randrange(900)}x" for _ in range(count)]

    texts = {i: prose() for i in range(100)}
    toxic = set(range(70, 100))
    for i in toxic:                     # an invented term of abuse, in changing places
        for _ in range(3):
            texts[i].insert(draw.randrange(60), "grubwort")
    texts[200] = [*texts[3][:30], "changed", *texts[3][31:]]
    texts[201] = texts[3]
    question = prose(20)
    texts[202] = [*prose(), *question, *prose()]
    texts[203] = [*prose(), "password=Zx81kQ02mmA7", *prose()]      # made up
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    rows += [(300, None), (301, ""), (None, "no id here"), (302, "said twice"), (302, "said twice")]
    write_tables(spark, scratch_dir,
                 [(i, t, None, "web", len(t or ""), "a", "b") for i, t in rows],
                 [(i, 1, int(i in toxic)) for i in range(100)] + [(5, None, None)],
                 [(1, " ".join(question)), (2, None)])

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {i for i, _ in rows} - toxic - {200, 201, 202}
    assert {r["doc_id"] for r in packed} == kept
    assert len(packed) == len(kept)     # short documents are one piece each, repeated rows one

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, docs, scratch_dir).collect()}
    assert "Zx81kQ02mmA7" not in masked[203]["text"]
    assert masked[203]["n_chars"] == len(masked[203]["text"])
    assert masked[300]["text"] is None and masked[4]["text"] == " ".join(texts[4])


def test_near_copies_are_dropped_by_row(spark, scratch_dir):
    first, other, third = (" ".join(f"{k}{i}" for i in range(40)) for k in "abc")
    rows = [(1, first), (2, first), (2, other), (None, third), (None, third + " more")]
    docs = spark.createDataFrame([(i, t, None, "web", len(t), "a", "b") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, third), (1, first), (2, other)]


def test_empty_tables(spark, scratch_dir):
    write_tables(spark, scratch_dir, [], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
