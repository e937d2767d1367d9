"""Quality scores from a factorisation machine.

A text is described by its hashed words, by statistics of its structure (shares of capitals,
symbols and repeated words, lengths of words and lines) and by numbers that come with it, such
as its length. Each statistic falls into one of a few steps. The machine gives every feature a
weight and a short vector, and every pair of features the product of their vectors, so that
"many capitals" can mean something else next to "every word repeats". The pairs need not be
listed: their sum is half of the squared sum of the vectors less the sum of their squares, which
takes time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import LETTER, PUNCTUATION, WORD_BASE, Words, segment_reduce, slices, split_words, texts_of, word_hashes
from shelfwise.llm.toxicity import held_out

WORD_BUCKETS = 1 << 15
SHARE_STEPS = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.15, 0.22, 0.3, 0.4, 0.5, 0.65, 0.8, 0.95])
STEPS = 32
SLICE = 1 << 20


def structure(data: np.ndarray, bounds: np.ndarray, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """The step of each text in each statistic of its structure."""
    size, n_words = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(words.bounds), 1)
    letters, capitals = LETTER[data], (data >= ord("A")) & (data <= ord("Z"))
    ends_marked = PUNCTUATION[data[words.ends - 1]] if len(words.ends) else np.zeros(0, bool)
    repeats = np.zeros(len(hashes), np.int64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[words.bounds[:-1][words.bounds[:-1] < words.bounds[1:]]] = 0
    text_of = np.repeat(np.arange(len(size)), np.diff(words.bounds))
    _, firsts = np.unique(hashes ^ text_of.astype(np.uint64) * WORD_BASE, return_index=True)
    distinct = np.bincount(text_of[firsts], minlength=len(size))

    def count(marks: np.ndarray, within: np.ndarray) -> np.ndarray:
        return segment_reduce(np.add, marks.astype(np.int64), within)

    shares = [
        count(capitals, bounds) / np.maximum(count(letters, bounds), 1),
        count(PUNCTUATION[data], bounds) / size,
        count((data >= ord("0")) & (data <= ord("9")), bounds) / size,
        count(ends_marked, words.bounds) / n_words,
        count(words.ends - words.starts == 1, words.bounds) / n_words,
        count(repeats, words.bounds) / n_words,
        1 - distinct / n_words,
        count(data == ord("\n"), bounds) / n_words,
    ]
    lengths = [size / n_words, np.diff(words.bounds)]
    return [np.searchsorted(SHARE_STEPS, s) for s in shares] + [magnitude(x) for x in lengths]


def magnitude(values: np.ndarray) -> np.ndarray:
    """Steps of non-negative numbers: two for each doubling, none above the last."""
    return np.minimum(2 * np.log2(1 + np.maximum(values, 0)), STEPS - 2).astype(int)


def features(batch: pa.RecordBatch, metadata: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each text's features, the features' numbers and their values.

    A text's words have a sum of squares of 1, and each statistic has the value 1.
    """
    texts = texts_of(batch.column("text"))
    words = split_words(texts)
    hashes = word_hashes(texts.data, words)
    n, owner = len(texts), np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    keys, counts = np.unique(owner * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    squares = segment_reduce(np.add, counts.astype(float) ** 2, np.searchsorted(keys, np.arange(n + 1) * WORD_BUCKETS))
    rows, codes, values = [keys // WORD_BUCKETS], [keys % WORD_BUCKETS], [counts / np.sqrt(squares)[keys // WORD_BUCKETS]]
    steps = structure(texts.data, texts.bounds, words, hashes)
    for name in metadata:
        given = batch.column(name).cast(pa.float64())
        steps.append(np.where(given.is_valid(), magnitude(np.nan_to_num(given.fill_null(0).to_numpy(zero_copy_only=False))), STEPS - 1))
    for i, step in enumerate(steps):
        rows.append(np.arange(n))
        codes.append(WORD_BUCKETS + i * STEPS + step)
        values.append(np.ones(n))
    order = np.argsort(np.concatenate(rows), kind="stable")
    bounds = np.searchsorted(np.concatenate(rows)[order], np.arange(n + 1))
    return bounds, np.concatenate(codes)[order].astype(np.int32), np.concatenate(values)[order].astype(np.float32)


@dataclass
class Machine:
    """A bias, and for each feature its weight (first column) and its vector."""

    bias: float
    table: np.ndarray

    def sums(self, bounds: np.ndarray, codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the sums of its features' weights and vectors."""
        scaled = self.table[codes] * values[:, None]
        total = np.add.reduceat(scaled, bounds[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:]), bounds[:-1])
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2, total

    def scores(self, batch: pa.RecordBatch, metadata: Sequence[str]) -> np.ndarray:
        odds, _ = self.sums(*features(batch, metadata))
        return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def train_machine(
    samples: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, weight: np.ndarray, size: int,
    vector: int = 8, rounds: int = 12, rate: float = 0.1, decay: float = 1e-4,
) -> Machine:
    """A machine trained on (feature numbers, values) of texts by adaptive gradient steps on the log loss."""
    rng = np.random.default_rng(7)
    table = np.hstack([np.zeros((size, 1)), rng.normal(0, 0.05, (size, vector))]).astype(np.float32)
    machine, seen, bias_seen = Machine(0.0, table), np.full_like(table, 1e-3), 1e-3
    for _ in range(rounds):
        order = rng.permutation(len(samples))
        for start in range(0, len(order), 64):
            picks = order[start : start + 64]
            bounds = np.concatenate([[0], np.cumsum([len(samples[i][0]) for i in picks])])
            codes, values = (np.concatenate([samples[i][part] for i in picks]) for part in (0, 1))
            odds, total = machine.sums(bounds, codes, values)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good[picks]) * weight[picks] / len(picks)
            of = np.repeat(np.arange(len(picks)), np.diff(bounds))
            slope = total[of] - table[codes] * values[:, None]
            slope[:, 0] = 1
            slope *= (error[of] * values)[:, None]
            order_by_code = np.argsort(codes, kind="stable")
            used, firsts = np.unique(codes[order_by_code], return_index=True)
            step = np.add.reduceat(slope[order_by_code].astype(np.float32), firsts, axis=0)
            step += decay * table[used]
            seen[used] += step**2
            table[used] -= rate * step / np.sqrt(seen[used])
            bias_seen += error.sum() ** 2
            machine.bias -= rate * error.sum() / np.sqrt(bias_seen)
    return machine


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str], most: int = 3000) -> Machine | None:
    """A machine from at most ``most`` labelled documents of each quality, weighted to the labels' true shares.

    The sample takes the labels with the lowest hashes of ``doc_id``, so it does not depend on
    order. None if the labels of documents don't show both qualities.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picks = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (0, 1)]
    sample = docs.select("doc_id", "text", *metadata).join(F.broadcast(picks[0].union(picks[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            bounds, codes, values = features(batch, metadata)
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x)) for x in (codes, values)]
            yield pa.record_batch([batch.column("doc_id").cast(pa.string()), batch.column("quality").cast(pa.int32()), *lists], names=["id", "quality", "codes", "values"])

    found = sample.mapInArrow(describe, "id string, quality int, codes array<int>, values array<float>").toArrow().sort_by([("id", "ascending")])
    good = found.column("quality").to_numpy().astype(float)
    if not 0 < good.sum() < len(good):
        return None
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    weight = np.where(good == 1, shares[1] / good.sum(), shares[0] / (len(good) - good.sum())) * len(good) / sum(shares.values())
    lists = [[x.values.to_numpy() for x in found.column(name)] for name in ("codes", "values")]
    return train_machine(list(zip(*lists)), good, weight, WORD_BUCKETS + STEPS * (10 + len(metadata)))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, whether its label was ``held_out``, the ``score`` (0 to 1, higher is better) and ``predicted``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality`` (0 or 1, others are
    ignored). ``metadata`` names further numeric columns of ``docs`` to learn from; nulls in them
    are a value of their own. Other columns do no harm. One row comes out per row in; null texts
    count as empty, and empty ones are scored like any other. Unless labels of both qualities can
    be learned from, every score is 1.
    """
    machine = train(docs, labels.where(~held_out()), metadata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            values = np.ones(batch.num_rows) if machine is None else machine.scores(batch, metadata)
            yield pa.record_batch([batch.column("doc_id"), pa.array(values)], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", *metadata).mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
