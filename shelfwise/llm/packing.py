"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document's tokens are hashed into a small vector, which is projected to a few
dimensions. The place of that point on a Hilbert curve orders the corpus, so neighbours on
the curve use similar words. The tokens are range-sorted by it, and each range is cut
into sequences one after the other. Only what is left at the end of a range is shorter; it
is cut into runs whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bpe import library_coder
from shelfwise.llm.documents import stored
from shelfwise.llm.text_arrays import slices

DIMENSIONS, BITS, BUCKETS = 4, 12, 64
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (rows of integers below ``2**bits``) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            inverted = (axis >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def curve_positions(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hilbert key of each document from the hashed counts of its ids."""
    n = len(bounds) - 1
    rng = np.random.Generator(np.random.PCG64(7))
    bucket = rng.integers(0, BUCKETS, 1 << 16)
    axes = np.linalg.qr(rng.standard_normal((BUCKETS, DIMENSIONS)))[0]
    cells = np.repeat(np.arange(n) * BUCKETS, np.diff(bounds)) + bucket[ids & 0xFFFF]
    vectors = np.sqrt(np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    points = np.clip((vectors @ axes + 1) / 2, 0, 1)
    return hilbert_keys(np.minimum(points * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)


def tokenizing(tokenizer_file: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = library_coder(tokenizer_file)
        for batch in slices(batches, most=8 << 20):
            ids, bounds = coder.encode_texts(batch.column("text"))
            keys = curve_positions(ids, bounds)
            ended = np.insert(ids, bounds[1:], end_id).astype("<u2")
            offsets = 2 * (bounds + np.arange(len(bounds)))
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(keys), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ended)]
            )
            yield pa.record_batch([batch.column("doc_id"), pa.array(keys), packed.cast(pa.binary())], names=["doc_id", "place", "ids"])

    return tokenize


Run = tuple[int | None, int, np.ndarray, int]


def cut(runs: Iterable[Run], sizes: Iterator[int]) -> Iterator[tuple[int, int, Run]]:
    """Cut runs of ids at the ends of sequences of the given sizes.

    Yields the sequence's number, the offset in it and the piece of the run there.
    """
    number, offset, size = 0, 0, next(sizes)
    for doc, start, ids, total in runs:
        at = 0
        while at < len(ids):
            if offset == size:
                number, offset, size = number + 1, 0, next(sizes)
            take = min(size - offset, len(ids) - at)
            yield number, offset, (doc, start + at, ids[at : at + take], total)
            at, offset = at + take, offset + take


def filling(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(found: list[tuple[int, int, Run]], first: int) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array([run[0] for _, _, run in found], pa.int64()),
                pa.array([run[1] for _, _, run in found], pa.int64()),
                pa.array([len(run[2]) for _, _, run in found], pa.int64()),
                pa.array([run[2].astype("<u4").tobytes() for _, _, run in found], pa.binary()),
                pa.array([run[3] for _, _, run in found], pa.int64()),
                pa.array([first + number for number, _, _ in found], pa.int64()),
                pa.array([offset for _, offset, _ in found], pa.int64()),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        left: list[Run] = []
        for batch in batches:
            docs = zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist())
            runs = left + [(doc, 0, ids, len(ids)) for doc, raw in docs for ids in [np.frombuffer(raw, "<u2")]]
            whole = sum(len(run[2]) for run in runs) // length
            found = list(cut(runs, iter(lambda: length, None)))
            left = [run for number, _, run in found if number >= whole]
            if whole:
                yield pieces([f for f in found if f[0] < whole], first)
                first += whole
        rest = sum(len(run[2]) for run in left)
        if rest:
            sizes = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
            yield pieces(list(cut(left, iter(sizes))), first)

    return fill


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents and their places in training sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Each document is its
    token ids followed by ``end_id``; null and empty texts are that id alone, and repeated
    rows are packed once each. Every id lies in exactly one piece: ``start`` counts the
    document's ids before it, ``ids`` holds them as little-endian 32-bit integers, and
    ``offset`` is its place in sequence ``sequence_id``. Sequences have no gaps. All have
    ``length`` ids, except the last few of each range, whose lengths are powers of two.
    Vocabularies of up to 65,536 ids are supported.
    """
    spark = docs.sparkSession
    tokens = docs.select("doc_id", "text").mapInArrow(tokenizing(tokenizer_file, end_id), "doc_id long, place long, ids binary")
    tokens = stored(tokens, "packing")
    order = ["place", F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "ids").mapInArrow(filling(length), PIECE_SCHEMA)
