"""The whole corpus pipeline on a small table, its stages' decisions, and operators on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import bpe, near_vectors, packing, token_counts, toxicity


def test_pipeline_packs_what_its_stages_keep(spark, data_root, monkeypatch):
    kept, stored = {}, corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    data_dir = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, data_dir)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [docs.count(), *[df.count() for df in list(kept.values())[:-1]]]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert all(df.columns == docs.columns for df in list(kept.values())[:-1])
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_toxic_rows_are_dropped_with_all_columns_kept(spark):
    rows = [(i, f"plain words number {i} " + ("grumblox" if i % 3 == 0 else "garden"), "x") for i in range(300)]  # a made-up insult
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == [i for i in range(300) if i % 3]
    assert left.where("doc_id is null").count() == 1


@pytest.mark.parametrize("job", ["pack", "count", "encode", "link", "score"])
def test_empty_tables(spark, job):
    docs = spark.createDataFrame([], "doc_id long, text string")
    word, byte = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    found = {
        "pack": lambda: packing.pack_documents(docs, word),
        "count": lambda: token_counts.token_counts(docs, byte),
        "encode": lambda: bpe.encode_documents(docs, word),
        "link": lambda: near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")),
        "score": lambda: toxicity.toxicity_scores(docs, docs.select("doc_id", F.lit(1).alias("toxic"))),
    }[job]()
    assert found.count() == 0
