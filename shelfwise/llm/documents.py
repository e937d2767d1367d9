"""Rows of a document table: identity, session settings and shared scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.runtime import checkpoint_root

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small(spark: SparkSession, rows: int = 2000) -> None:
    """Bound the rows sent to Python at once, as texts can be long; a lower setting stays."""
    now = int(spark.conf.get(ARROW_ROWS))
    if now <= 0 or now > rows:
        spark.conf.set(ARROW_ROWS, str(rows))


def row_key() -> list[Column]:
    """Two 64-bit hashes that tell rows apart by ``doc_id`` and ``text``; equal rows share them."""
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id", F.lit(1)).alias("key_b")]


def with_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from struct ``row``, with ``new_text`` as text and its length in ``n_chars``."""
    new = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        same = F.col("new_text").eqNullSafe(F.col("row.text"))
        new["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.length("new_text")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back.

    Cuts the plan: what follows, a lost executor included, reads the files instead of
    computing the rows again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shelfwise-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
