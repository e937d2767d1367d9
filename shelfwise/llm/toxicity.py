"""Toxicity scores from a string-kernel support vector machine.

Insults are often disguised: with letters put in between, or with endings of their own. The
kernel compares two words by the triples of characters they share in order, with up to one
other character between neighbours; each skipped character costs. Landmark words (Nyström's
method) stand for the whole kernel, and a linear support vector machine is trained on the
kernel values to them.

Labels are given for documents, not words. Each toxic document of the training sample gives its
sentence's telling word: the one that is most typical of toxic documents. Clean documents
give the counterexamples. A document is as toxic as its most toxic word.

The kernel is a sum over triples, so the trained machine is one weight for each triple, and a
text is scored by adding up weights. Training takes a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import LOWER, Texts, segment_reduce, slices, split_words, texts_of

TABLE_BITS = 20
#: Text bytes scored at once; the arrays made for them take some thirty times as much.
SLICE = 1 << 20
SKIP_COST = 0.6
STEPS = [(1, 1), (1, 2), (2, 1), (2, 2)]
PUNCTUATION = ".,;:!?\"'()[]"


def triples(data: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip characters: places, triple codes there, and their worth.

    ``group`` numbers the word of each byte, negative outside words.
    """
    codes = data.astype(np.uint32)
    for a, b in STEPS:
        n = len(data) - a - b
        if n <= 0:
            continue
        at = np.flatnonzero((group[:n] == group[a + b :]) & (group[:n] >= 0))
        code = (codes[at] << 16 | codes[at + a] << 8 | codes[at + a + b]) * np.uint32(0x9E3779B1)
        yield at, code >> np.uint32(32 - TABLE_BITS), SKIP_COST ** (a + b - 2)


def grouped(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the word number of each byte, and the texts' bounds in words."""
    words = split_words(texts)
    group = np.full(len(texts.data), -1, np.int64)
    lengths = words.ends - words.starts
    inside = np.arange(int(lengths.sum())) + np.repeat(words.starts - (np.cumsum(lengths) - lengths), lengths)
    group[inside] = np.repeat(np.arange(len(lengths)), lengths)
    return LOWER[texts.data], group, words.bounds


@dataclass
class Model:
    """A weight for each triple, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, column: pa.Array) -> np.ndarray:
        """Margin of each text's most toxic word; texts without words get the lowest there is."""
        data, group, bounds = grouped(texts_of(column))
        sums = np.zeros(int(bounds[-1]))
        for at, code, worth in triples(data, group):
            sums += worth * np.bincount(group[at], self.weights[code], minlength=len(sums))
        return segment_reduce(np.maximum, sums + self.bias, bounds, empty=-10)

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column) + self.shift, -30, 30)))


def kernel_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, triple codes and values of the words' sparse kernel features."""
    data, group, bounds = grouped(texts_of(pa.array(words, pa.string())))
    found = [(group[at], code, np.full(len(at), worth)) for at, code, worth in triples(data, group)]
    rows, codes, values = (np.concatenate(x) if x else np.zeros(0, int) for x in zip(*found))
    return np.searchsorted(bounds, rows, "right") - 1, codes, values


def kernel_to(landmarks: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of words (rows) and landmarks (columns), and the landmarks' features and codes."""
    rows, codes, values = kernel_features(landmarks)
    used = np.unique(codes)
    base = np.zeros((len(landmarks), len(used)))
    np.add.at(base, (rows, np.searchsorted(used, codes)), values)
    base /= np.maximum(np.linalg.norm(base, axis=1, keepdims=True), 1e-9)
    out = np.zeros((len(words), len(landmarks)))
    for i in range(0, len(words), 1000):
        rows, codes, values = kernel_features(words[i : i + 1000])
        place = np.minimum(np.searchsorted(used, codes), len(used) - 1)
        known = used[place] == codes
        part = np.zeros((len(words[i : i + 1000]), len(used)))
        np.add.at(part, (rows[known], place[known]), values[known])
        out[i : i + 1000] = part @ base.T
    return out, base, used


def train_machine(toxic: dict[str, int], clean: list[str], landmarks: int = 400, cost: float = 300.0) -> Model:
    """A linear support vector machine (squared hinge loss) on Nyström features of words.

    ``toxic`` has the number of documents that each word tells of, most first; words count by it.
    """
    support, toxic = np.array([*toxic.values()], float), [*toxic]
    marks = toxic[: landmarks // 2] + clean[: landmarks // 2]
    values, base, used = kernel_to(marks, toxic + clean)
    spread, axes = np.linalg.eigh(base @ base.T)
    keep = spread > 1e-6 * spread.max()
    whiten = axes[:, keep] / np.sqrt(spread[keep])
    x = np.hstack([values @ whiten, np.ones((len(values), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    importance = cost * np.concatenate([np.sqrt(support) / np.sqrt(support).sum(), np.full(len(clean), 1 / len(clean))])
    w, ridge = np.zeros(x.shape[1]), np.ones(x.shape[1])
    ridge[-1] = 1e-3
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * importance[active, None]
        new = np.linalg.solve(xa.T @ x[active] + np.diag(ridge), xa.T @ y[active])
        if np.abs(new - w).max() < 1e-6:
            break
        w = (w + new) / 2
    weights = np.zeros(1 << TABLE_BITS)
    weights[used] = (whiten @ w[:-1]) @ base
    return Model(weights, float(w[-1]))


def calibrate(model: Model, margins: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit the log odds of the toxic label to the margin (two parameters, ridge towards slope 1)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * (w - prior))
        w += np.clip(step, -2, 2)
    return Model(model.weights, model.bias, *map(float, w))


def scoring(model: Model, how: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            values = pa.array(getattr(model, how)(batch.column("text")))
            yield pa.record_batch([batch.column(0), values], names=[batch.schema.names[0], "score"])

    return score


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_clean: int = 6000) -> Model | None:
    """A model from at most ``most_toxic`` and ``most_clean`` labelled documents.

    The sample takes the labels with the lowest hashes of ``doc_id``, so it does not depend on
    order. Copies of a text count once. None if either label is missing.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picks = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for value, most in ((1, most_toxic), (0, most_clean))
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id").dropDuplicates(["text"]).cache()
    words = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    words = F.filter(F.array_distinct(words), lambda w: F.length(w).between(3, 30))
    exploded = sample.select("doc_id", "toxic", F.explode(words).alias("word"))
    counts = exploded.groupBy("word").agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs"))
    clean = counts.where("clean_docs > 0").orderBy(F.xxhash64("word")).limit(6000).select("word").collect()
    typical = F.col("toxic_docs") / (1 + 20 * F.col("clean_docs"))
    telling = exploded.where("toxic = 1").join(counts.where("toxic_docs > 1"), "word").groupBy("doc_id").agg(F.max_by("word", F.struct(typical, "word")).alias("word"))
    toxic = telling.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).orderBy(F.desc("docs"), "word").limit(1000).collect()
    if not toxic or not clean:
        sample.unpersist()
        return None
    least = max(2, 0.02 * toxic[0]["docs"])
    support = {r["word"]: r["docs"] for r in toxic if r["docs"] >= least} or {r["word"]: r["docs"] for r in toxic}
    model = train_machine(support, [r["word"] for r in clean])
    margins = sample.select("toxic", "text").mapInArrow(scoring(model, "margins"), "toxic int, score double").collect()
    sample.unpersist()
    found = np.array([(r["score"], r["toxic"]) for r in margins], float)
    return calibrate(model, found[:, 0], found[:, 1])


def held_out() -> Column:
    """Documents whose labels are never learned from: a quarter, by checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, whether its label was ``held_out``, the ``score`` (0 to 1) and ``predicted``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1, nulls
    are ignored). Only the text decides a score. One row comes out per row in; null and empty
    texts get the lowest score. Without usable labels every score is 0.
    """
    model = train(docs, labels.where(~held_out())) or Model(np.zeros(1 << TABLE_BITS), 0.0, 0.0, -30.0)
    scored = docs.select("doc_id", "text").mapInArrow(scoring(model, "scores"), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``threshold``.

    A row without text stays, as do all rows if there are no usable labels.
    """
    model = train(docs, labels.where(~held_out()))
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            yield batch.filter(pa.array(model.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)
