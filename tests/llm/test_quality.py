"""Quality scores on held-out documents, the pair identity against brute force, and odd input.

All texts are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality

SCHEMA = "doc_id long, text string, score string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark):
    rng, rows, labels = random.Random(6), [], []
    spoil = [str.upper, lambda t: " ".join([t.split()[0]] * 60), lambda t: t.replace(" ", "$$$ "), lambda t: t.replace(" ", " | ")]
    for i in range(800):
        text, low = prose(rng, rng.randint(30, 90)), i % 4 == 0
        rows.append((i, rng.choice(spoil)(text) if low else text, "clash", None if i % 7 else len(text)))
        labels.append((i, int(not low)))
    rows += [(900, None, None, None), (901, "", None, 0), (902, " \n", None, 2), (None, "no id", None, 5), rows[1]]
    labels += [(None, 1), (5000, 0), (3, None), (4, 7), (1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents(tables):
    docs, labels = tables
    found = quality.quality_scores(docs, labels, metadata=["n_chars"]).collect()
    held = [r for r in found if r.held_out and r.doc_id < 800]
    assert len(found) == 805 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 4 != 0) for r in held) >= 0.97 * len(held)


def test_labels_held_out_are_not_learned_from(tables):
    docs, labels = tables
    flipped = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [{r.doc_id: r.score for r in quality.quality_scores(docs, known).collect()} for known in (labels, flipped)]
    assert scores[0] == scores[1]


def test_pairs_by_sums_of_squares():
    rng = np.random.default_rng(1)
    machine = quality.Machine(0.3, rng.normal(size=(20, 5)))
    bounds, codes, values = np.array([0, 4, 9]), rng.integers(0, 20, 9), rng.random(9)
    odds, _ = machine.sums(bounds, codes, values)
    for text in range(2):
        at = range(bounds[text], bounds[text + 1])
        single = sum(machine.table[codes[i], 0] * values[i] for i in at)
        pairs = sum(machine.table[codes[i], 1:] @ machine.table[codes[j], 1:] * values[i] * values[j] for i in at for j in at if i < j)
        assert abs(odds[text] - (0.3 + single + pairs)) < 1e-9


def test_features_of_each_text_do_not_depend_on_its_neighbours():
    texts = ["", "a a A", "one two\nTWO!! 3 4", None, "é é", "x"]
    batch = pa.record_batch([pa.array(texts), pa.array([1, None, 3, 4, 5, 6])], names=["text", "size"])
    bounds, codes, values = quality.features(batch, ["size"])
    for i in range(len(texts)):
        alone = quality.features(batch.slice(i, 1), ["size"])
        assert np.array_equal(alone[1], codes[bounds[i] : bounds[i + 1]]) and np.allclose(alone[2], values[bounds[i] : bounds[i + 1]])


def test_without_labels_or_documents(tables):
    docs, labels = tables
    for known in (labels.limit(0), labels.where("quality = 1")):
        assert {r.score for r in quality.quality_scores(docs, known).collect()} == {1.0}
    assert quality.quality_scores(docs.where(F.lit(False)), labels).count() == 0
