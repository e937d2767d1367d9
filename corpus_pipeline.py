"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their
columns; the last returns the packed pieces. ``run`` applies them to the documents of a
folder of tables, storing each stage's result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import near_duplicates, packing, repeated_passages, secrets, toxicity
from shelfwise.llm.documents import keep_batches_small, stored
from shelfwise.llm.jobs import WORD_BPE, tokenizer_file


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read as toxic, by a model trained on the folder's labels."""
    keep_batches_small(spark)
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    keep_batches_small(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that repeat across documents, but for their first place."""
    keep_batches_small(spark)
    return repeated_passages.drop_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    keep_batches_small(spark)
    return packing.pack_documents(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
