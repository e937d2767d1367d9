"""Rearranged texts against a plain restatement of the rule, and back to the originals.

All texts are made up for the tests.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infilling


def by_hand(doc_id, text, seed=1):
    """Form, cuts and output of one text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    odd = [None, "", "a", " \n", "é", "👩‍👧日本", "has <M> inside", "<", "<P", "P>" * 3, "<S" * 40, "x" * 70_000]
    letters = "ab é\n日👩<PSM>"
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], "doc_id long, text string, form string, n long").repartition(3)


def test_outputs_and_originals(docs, texts):
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, text)
        assert r.back == text and r.n == len(text)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_long_texts_are_cut_in_parts(spark, monkeypatch):
    text = "".join(random.Random(9).choices("ab é日👩", k=2_000))
    whole = [x[0].as_py() for x in infilling.cut(infilling.pa.array([text]), infilling.pa.array([700]), infilling.pa.array([1500]))]
    monkeypatch.setattr(infilling, "PART_BYTES", 64)
    assert [x[0].as_py() for x in infilling.cut_long(text, 700, 1500)] == whole == [text[:700], text[700:1500], text[1500:]]


def test_digests_and_empty_tables(docs, texts):
    row = infilling.infilling_digests(docs.where("doc_id = 20")).first()
    assert row.output_sha256 == hashlib.sha256(by_hand(20, texts[20])[3].encode()).hexdigest()
    assert row.restored_sha256 == hashlib.sha256(texts[20].encode()).hexdigest()
    assert infilling.infilling_digests(docs.where(F.lit(False))).count() == 0
