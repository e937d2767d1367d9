"""Removing passages that repeat across a corpus, by hashed runs of sentences.

A sentence ends at a full stop, exclamation or question mark, or at a line break. Long ones are
cut into pieces at words whose hash is the least among their neighbours, so equal passages get
equal cuts whatever stands before them. From each piece on, a run of three whole sentences, or
of 24 words if those come first, is hashed and joined over the whole corpus. A run of fewer than
eight words would be too common to count, so it goes on until it has eight. All pieces of a run
that stood somewhere before are removed; its first place, by ``doc_id`` and then position, is
kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import stored, with_text
from shelfwise.llm.text_arrays import WORD_BASE, Texts, mix, powers, slices, spans_as_strings, split_words, texts_of, word_hashes

RUN, ENOUGH_WORDS, FEWEST_WORDS = 3, 24, 8
NEIGHBOURS = 2
INVERSE_BASE = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))

ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".!?"]] = True


@dataclass
class Pieces:
    """Piece ``i`` starts at byte ``starts[i]`` and word ``words[i]``; text ``j`` has pieces ``bounds[j]:bounds[j + 1]``.

    ``words`` has the number of all words at its end. ``sentence`` numbers the pieces' sentences, and
    ``hashes`` are those of the single words.
    """

    starts: np.ndarray
    words: np.ndarray
    sentence: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def pieces(texts: Texts) -> Pieces:
    """Sentences, the long ones cut where a word and its neighbours on both sides say so."""
    words = split_words(texts)
    n = len(words.starts)
    if not n:
        return Pieces(np.zeros(0, int), np.zeros(1, int), np.zeros(0, int), np.zeros(len(texts) + 1, int), np.zeros(0, np.uint64))
    lines = np.cumsum(texts.data == ord("\n"))
    first = np.zeros(n, bool)
    first[0] = True
    first[1:] = ENDS[texts.data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1] - 1])
    first[words.bounds[:-1][words.bounds[:-1] < n]] = True
    sentence, hashes = np.cumsum(first), word_hashes(texts.data, words)
    least = np.ones(n, bool)
    for i in range(1, NEIGHBOURS + 1):
        together = sentence[i:] == sentence[:-i]
        least[:i] = least[-i:] = False
        least[i:] &= together & (hashes[i:] <= hashes[:-i])
        least[:-i] &= together & (hashes[:-i] <= hashes[i:])
    starts = np.flatnonzero(first | least)
    return Pieces(words.starts[starts], np.append(starts, n), sentence[starts], np.searchsorted(starts, words.bounds), hashes)


def run_ends(found: Pieces) -> np.ndarray:
    """The piece behind the run that starts at each piece; beyond all pieces if the run is not full."""
    sentence = found.sentence
    if not len(sentence):
        return np.zeros(0, int)
    inside = np.append(False, sentence[1:] == sentence[:-1])
    whole = np.searchsorted(np.append(sentence, sentence[-1] + 1), sentence + RUN + inside)
    enough = np.searchsorted(found.words, found.words[:-1] + ENOUGH_WORDS)
    return np.maximum(np.minimum(whole, enough), np.searchsorted(found.words, found.words[:-1] + FEWEST_WORDS))


def hashing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = pieces(texts_of(batch.column("text")))
        ends = run_ends(found)
        text = np.repeat(np.arange(batch.num_rows), np.diff(found.bounds))
        firsts = np.flatnonzero(ends <= found.bounds[1:][text])
        text, n = text[firsts], len(found.hashes)
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * powers(WORD_BASE, n)[:n])])
        start = found.words[firsts]
        runs = mix((before[found.words[ends[firsts]]] - before[start]) * powers(INVERSE_BASE, n)[start])
        yield pa.record_batch(
            [pa.array(runs.view(np.int64)), batch.column("doc_id").take(pa.array(text)), batch.column("row").take(pa.array(text)), pa.array((firsts - found.bounds[text]).astype(np.int32))],
            names=["run", "doc_id", "row", "at"],
        )


def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and its numbers of pieces and of removed ones."""
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        found = pieces(texts)
        starts, bounds, runs = found.starts, found.bounds, batch.column("runs")
        text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().fill_null(0).to_numpy())
        at = runs.flatten().to_numpy() + bounds[text]
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, run_ends(found)[at], -1)
        gone = np.cumsum(covered[:-1]) > 0
        change = np.zeros(len(texts.data) + 1, np.int8)
        ends = np.append(starts[1:], len(texts.data))
        last = bounds[1:][np.diff(bounds) > 0] - 1
        ends[last] = texts.bounds[1:][np.diff(bounds) > 0]
        np.add.at(change, starts[gone], 1)
        np.add.at(change, ends[gone], -1)
        kept = np.cumsum(change[:-1]) == 0
        left = spans_as_strings(texts.data[kept], np.concatenate([[0], np.cumsum(kept)])[texts.bounds])
        removed = np.concatenate([[0], np.cumsum(gone)])
        yield pa.record_batch(
            [batch.column("row_id"), left.cast(pa.string()), pa.array(np.diff(bounds)), pa.array(np.diff(removed[bounds]))],
            names=["row_id", "new_text", "n_sentences", "n_removed"],
        )


def later_runs(docs: DataFrame) -> DataFrame:
    """For each ``row`` (a hash of ``doc_id`` and ``text``) the ``runs`` that stood somewhere before."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    runs = keyed.mapInArrow(hashing, "run long, doc_id long, row long, at int")
    place = F.struct("doc_id", "row", "at")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Stored, so that the join has its own shuffle and can split a run that many documents share.
    later = runs.join(stored(firsts.select("run", "first"), "first_runs"), "run").where(place != F.col("first"))
    return later.groupBy("row").agg(F.collect_set("at").alias("runs"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``new_text``, ``n_sentences`` and ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; further columns stay in ``row``. Null texts stay null
    and, like empty ones, have no sentences; pieces of long sentences count as sentences. Rows
    equal in ``doc_id`` and ``text`` count as one document and are cut alike.
    """
    rows = docs.select(F.struct("*").alias("whole"), F.xxhash64("doc_id", "text").alias("row"))
    found = rows.join(later_runs(docs), "row", "left")
    schema = f"row_id {found.schema['whole'].dataType.simpleString()}, new_text string, n_sentences long, n_removed long"
    cut = found.select(F.col("whole").alias("row_id"), F.col("whole.text").alias("text"), "runs").mapInArrow(cutting, schema)
    return cut.select(F.col("row_id").alias("row"), F.when(F.col("row_id.text").isNotNull(), F.col("new_text")).alias("new_text"), "n_sentences", "n_removed")


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` left, its ``n_sentences`` before and the ``n_removed`` ones, pieces of long ones counted."""
    cut = cut_repeats(docs.select("doc_id", "text"))
    return cut.select("row.doc_id", F.col("new_text").alias("text"), "n_sentences", "n_removed")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without repeated passages; rows of which nothing is left are dropped."""
    cut = cut_repeats(docs)
    left = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_sentences"))
    return with_text(cut.where(left), docs)
