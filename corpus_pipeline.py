"""Cleans a document table and packs it into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with all
their columns; the last one returns packed token pieces. :func:`run` writes every stage's
result to the shared folder and goes on from there, so a lost executor costs one stage at
most. Rows repeated in full are kept once from the second stage on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.decontamination import without_benchmark_passages
from tidecast.llm.jobs import END_TOKEN, tokenizer_file
from tidecast.llm.near_duplicates import near_duplicate_groups
from tidecast.llm.packing import pack_documents
from tidecast.llm.secrets import train_tagger, without_secrets
from tidecast.llm.toxicity import learn_lexicon, toxicity
from tidecast.session import cut_lineage, output_dir

ROW_KEY = "_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject; null and empty texts stay."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Copies share at least 80 % of their five-word shingles. Rows are told apart by a key of
    their own, so ids may be missing or repeated; rows without an id are kept last.
    """
    keyed = cut_lineage(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))
    groups = near_duplicate_groups(keyed, id_col=ROW_KEY).select(ROW_KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    kept = (keyed.select(ROW_KEY, "doc_id").join(groups, ROW_KEY).groupBy("component_id")
            .agg(F.min(order)[ROW_KEY].alias(ROW_KEY)).select(ROW_KEY))
    return keyed.join(kept, ROW_KEY, "left_semi").select(docs.columns).dropDuplicates()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    masked = docs.withColumn("text", without_secrets(F.col("text"), train_tagger(docs)))
    return masked.withColumn("n_chars", F.when(
        F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file(), END_TOKEN)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
