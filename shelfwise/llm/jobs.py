"""Jobs over a folder of corpus tables: one function of (spark, data_dir) for each.

Each reads its whole table. Tokenizer files are taken from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, infilling, near_duplicates, near_vectors, packing, quality, repeated_bytes, repeated_passages, secrets, token_counts, toxicity,
)
from shelfwise.llm.documents import keep_batches_small

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates, and whether it is the one to keep."""
    return near_duplicates.component_report(read(spark, data_dir, "documents"))


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that stood somewhere before."""
    return repeated_passages.passage_report(read(spark, data_dir, "documents"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stood somewhere before."""
    return repeated_bytes.repeated_bytes_report(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    return toxicity.toxicity_scores(read(spark, data_dir, "documents"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; its length is metadata."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.quality_scores(read(spark, data_dir, "documents"), labels, metadata=["n_chars"])


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of it and of the text restored from it."""
    return infilling.infilling_digests(read(spark, data_dir, "documents"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read(spark, data_dir, "embeddings"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong spans, all spans."""
    return secrets.secret_digests(read(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file(WORD_BPE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.token_counts(read(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE))


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(read(spark, data_dir, "documents"), tokenizer_file(WORD_BPE))
