"""Corpus jobs: the document operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir)`` and returns one row per document, page or find.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.alignment import align_documents
from tidecast.llm.byte_pairs import decoded, encode_documents
from tidecast.llm.decontamination import find_benchmark_passages
from tidecast.llm.licenses import find_licenses, known_notices
from tidecast.llm.near_duplicates import near_duplicate_groups
from tidecast.llm.packing import pack_documents
from tidecast.llm.repeated_passages import remove_repeated_passages
from tidecast.llm.secrets import find_secrets, train_tagger
from tidecast.llm.sharding import assign_shards
from tidecast.llm.toxicity import held_out, learn_lexicon, score_toxicity
from tidecast.llm.warc import read_archives, write_archives
from tidecast.llm.whitening import fixed_point, whiten
from tidecast.session import output_dir

SHARDS = 40
END_TOKEN = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), END_TOKEN,
                          with_ids=False)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of these, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = find_secrets(docs, train_tagger(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the longest overlap."""
    return find_benchmark_passages(_table(spark, data_dir, "documents"),
                                   _table(spark, data_dir, "benchmark"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard after one more is appended."""
    placed = assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), 3, 85)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words seen in earlier ones."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"), 50)
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, _table(spark, data_dir, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "terms")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose notices occur in documents."""
    return find_licenses(_table(spark, data_dir, "documents"), known_notices(spark))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading them back finds."""
    path = output_dir(spark, "archive_pages")
    write_archives(_table(spark, data_dir, "pages"), path, "1970-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie side by side in every document."""
    return align_documents(_table(spark, data_dir, "documents"),
                           tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"), with_groups=False)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    coded = encode_documents(_table(spark, data_dir, "documents"), file)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decoded(F.col("ids"), file).cast("binary"), 256)
                        .alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 main components, with unit variance."""
    vectors = _table(spark, data_dir, "embeddings")
    return whiten(vectors.select("vec_id", fixed_point(F.col("embedding")).alias("x")))
