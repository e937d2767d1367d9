"""Removing byte strings that stood earlier in the corpus, by longest-previous-factor arrays.

A byte goes if a string of ``length`` bytes around it also starts earlier: in a smaller
``doc_id``, or before in the same document. In a sorted list of all suffixes, the earlier suffix
that shares most with a given one is the nearest on either side that starts earlier. The longer
of the two common prefixes is the suffix's longest previous factor; where it has ``length`` bytes
or more, they are a later copy.

Most text repeats nowhere, so only stretches that may repeat are sorted. Every window of
``length`` bytes is named by the least hash among its 24-byte strings. Equal windows have equal
names. Neighbouring windows of one name form a stretch, and stretches whose name occurs once in
the corpus are dropped. Of equal stretches only the first is sorted; the others are copies
throughout. What is left is sorted in blocks of whole names. A line that many documents share
between different neighbours gives one name a stretch for each of them; the windows of names
with more than ``NAME_BYTES`` are hashed whole and joined with their first places instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import stored
from shelfwise.llm.text_arrays import BYTE_CODES, LETTER_BASE, mix, powers, segment_reduce, slices, texts_of

GRAM = 24
BLOCK_BYTES, NAME_BYTES = 1 << 20, 512 << 10
#: Text bytes worked on at once; the arrays made for them take some sixty times as much.
SLICE = 1 << 20


def grams(data: np.ndarray, width: int = GRAM) -> np.ndarray:
    """Hash of the ``width`` bytes from each place on, built by joining runs of doubled size."""
    sizes = {1: BYTE_CODES[data]}
    size = 1
    while 2 * size <= width:
        h = sizes[size]
        sizes[2 * size] = h[: max(len(h) - size, 0)] + h[size:] * LETTER_BASE ** np.uint64(size)
        size *= 2
    h, done = sizes[size], size
    while done < width:
        size //= 2
        if done + size <= width:
            n = max(len(data) - done - size + 1, 0)
            h = h[:n] + sizes[size][done : done + n] * LETTER_BASE ** np.uint64(done)
            done += size
    return mix(h)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with one name: name, start, number of windows, occurrences.

    Occurrences are 2 if the string that gives the name stands there more than once, so that
    the stretch may repeat within itself.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    hashes = grams(data)
    names = least_in_windows(hashes, length - GRAM + 1)
    inside = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(bounds)
    long = sizes >= length
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - length + 1, -1)
    inside = np.cumsum(inside)[: len(names)] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (names[1:] != names[:-1])
    starts = bounds[:-1][long]
    new[starts] = True
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
    most = length - GRAM + 1
    parts = -(-windows // most)  # a stretch of text with a short period is long; cut it
    part = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, windows = np.repeat(starts, parts) + part * most, np.repeat(windows, parts) - part * most
    windows = np.minimum(windows, most)
    passed = np.concatenate([[0], np.cumsum(hashes[: len(names)] == names)])
    return names[starts], starts, windows, 1 + (passed[starts + windows - 1] > passed[starts])


def naming(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            texts = texts_of(batch.column("text"))
            names, starts, windows, times = stretches(texts.data, texts.bounds, length)
            text = np.searchsorted(texts.bounds, starts, "right") - 1
            yield pa.record_batch(
                [pa.array(names.view(np.int64)), batch.column("row").take(pa.array(text)), pa.array(starts - texts.bounds[text]), pa.array(windows), pa.array(times)],
                names=["name", "row", "start", "windows", "times"],
            )

    return name


def flat_structs(column: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Text number and place in the batch's bytes of each struct in a column of lists, and the structs."""
    found = column.flatten()
    text = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    return text, found.field("start").to_numpy() + bounds[text], found


def digesting(length: int, with_bytes: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches with a hash of their bytes, or with the bytes themselves and whether their name is ``wide``."""
    last = "wide" if with_bytes else "times"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            texts = texts_of(batch.column("text"))
            text, starts, found = flat_structs(batch.column("parts"), texts.bounds)
            sizes = found.field("windows").to_numpy() + length - 1
            ends = np.cumsum(sizes)
            data = texts.data[np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)]
            bounds = np.concatenate([[0], ends])
            if with_bytes:
                offsets = pa.py_buffer(bounds.astype(np.int32))
                content = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)])
            else:
                inside = np.arange(len(data)) - np.repeat(bounds[:-1], sizes)
                codes = BYTE_CODES[data] * powers(LETTER_BASE, 2 * length)[inside]
                content = pa.array(mix(segment_reduce(np.add, codes, bounds) + sizes.astype(np.uint64)).view(np.int64))
            at = pa.array(text)
            yield pa.record_batch(
                [found.field("name"), content, batch.column("doc_id").take(at), batch.column("row").take(at), found.field("start"), found.field("windows"), found.field(last)],
                names=["name", "content", "doc_id", "row", "start", "windows", last],
            )

    return digest


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes sorted by at least their first ``depth`` values, and numbers that tell apart runs of doubled size."""
    code, codes, size = data, [data], 1
    span = int(data.max()) + 1
    while size < depth:
        if span > 1 << 31:
            order = np.argsort(code)
            ordered = code[order]
            rank = np.empty_like(code)
            rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
            code, span = rank, len(rank) + 2
        behind = np.zeros_like(code)
        behind[: max(len(code) - size, 0)] = code[size:]
        code, span, size = code * span + behind, span * span, 2 * size
        codes.append(code)
    return np.argsort(code), codes


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, from the ranks of doubled runs."""
    n, shared = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < n) & (y < n)
        same = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        shared += same.astype(np.int64) << level
    return shared


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, -1 if none."""
    before = np.arange(-1, len(values) - 1)
    while True:
        wrong = np.flatnonzero((before >= 0) & (values[before] > values))
        if not len(wrong):
            return before
        before[wrong] = before[before[wrong]]


def agree(codes: list[np.ndarray], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes ``a`` and ``b`` share their first ``length`` values."""
    same, done = np.ones(len(a), bool), 0
    for level, code in enumerate(codes):
        if length >> level & 1:
            x, y = np.minimum(a + done, len(code) - 1), np.minimum(b + done, len(code) - 1)
            same &= code[x] == code[y]
            done += 1 << level
    return same


def longest_previous(data: np.ndarray, length: int) -> np.ndarray:
    """For each place, the longest string from there that also starts at an earlier place.

    Strings shorter than ``length`` count as none. They leave most suffixes without a neighbour
    that matters, and these are passed over.
    """
    order, codes = suffix_order(data, length)
    near = agree(codes, order[:-1], order[1:], length)
    order = order[np.append(near, False) | np.append(False, near)]
    earlier = previous_smaller(order), len(order) - 1 - previous_smaller(order[::-1])[::-1]
    longest = np.zeros(len(data), np.int64)
    for other in earlier:
        known = (other >= 0) & (other < len(order))
        here = order[known]
        longest[here] = np.maximum(longest[here], common_prefixes(codes, here, order[other[known]]))
    longest[longest < length] = 0
    return longest


def copied_in_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """The windows of a block's stretches that start with a string seen earlier, as runs."""
    keys = [("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")]
    block = block.take(pc.sort_indices(block, sort_keys=keys, null_placement="at_start")).combine_chunks()
    sizes = block["windows"].to_numpy() + length
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    content = b"\0".join(block["content"].to_pylist()) + b"\0"
    data = np.frombuffer(content, np.uint8).astype(np.int64) + 1
    data[bounds[1:] - 1] = 256 + np.arange(len(sizes))  # an end of its own for each stretch
    found = np.flatnonzero(longest_previous(data, length))
    new = np.ones(len(found), bool)
    new[1:] = np.diff(found) > 1
    first = found[new]
    stretch = np.searchsorted(bounds, first, "right") - 1
    start = block["start"].to_numpy()[stretch] + first - bounds[stretch]
    runs = np.diff(np.append(np.flatnonzero(new), len(found)))
    return pa.record_batch([block["row"].combine_chunks().take(pa.array(stretch)), pa.array(start), pa.array(runs)], names=["row", "start", "windows"])


def sorting(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Works through stretches sorted by name in blocks that end where a name ends."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > BLOCK_BYTES:
                block = pa.Table.from_batches(held)
                names = block["name"].to_numpy()
                end = int(np.searchsorted(names, names[-1]))
                if end:
                    yield copied_in_block(block.slice(0, end), length)
                    held = block.slice(end).to_batches()
        if held and sum(b.num_rows for b in held):
            yield copied_in_block(pa.Table.from_batches(held), length)

    return sort


def hashing(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of each window of the stretches, with its place."""
        for batch in batches:
            if not batch.num_rows:
                continue
            windows = batch.column("windows").to_numpy()
            hashes = grams(np.frombuffer(b"".join(batch.column("content").to_pylist()), np.uint8), length)
            stretch = np.repeat(np.arange(len(windows)), windows)
            inside = np.arange(len(stretch)) - (np.cumsum(windows) - windows)[stretch]
            begin = np.cumsum(windows + length - 1) - (windows + length - 1)
            at = pa.array(stretch)
            yield pa.record_batch(
                [pa.array(hashes[begin[stretch] + inside].view(np.int64)), batch.column("doc_id").take(at), batch.column("row").take(at), pa.array(batch.column("start").to_numpy()[stretch] + inside)],
                names=["window", "doc_id", "row", "start"],
            )

    return hash_windows


def cutting(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bytes kept of each text; ``copy`` tells that an equal text stood earlier."""
        for batch in slices(batches, most=SLICE):
            texts = texts_of(batch.column("text"))
            text, starts, found = flat_structs(batch.column("parts"), texts.bounds)
            change = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + found.field("windows").to_numpy() + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            sizes = np.diff(texts.bounds)
            gone |= np.repeat(batch.column("copy").to_numpy(zero_copy_only=False) & (sizes >= length), sizes)
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            edges = texts.bounds[:-1][sizes > 0]
            first[edges] = gone[edges]
            totals = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, first)]
            removed, spans = (np.diff(t[texts.bounds]) for t in totals)
            kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


PARTS = "array<struct<name:bigint,start:bigint,windows:bigint,wide:boolean>>"
STRETCH = "name long, content {}, doc_id long, row long, start long, windows long, {}"


def later_windows(stretches: DataFrame, length: int) -> DataFrame:
    """The windows of ``stretches`` that also start at an earlier place, as runs of one."""
    windows = stretches.mapInArrow(hashing(length), "window long, doc_id long, row long, start long")
    place = F.struct("doc_id", "row", "start")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Stored, so that the join has its own shuffle and can split a window that many stretches share.
    later = windows.join(stored(firsts.select("window", "first"), "first_windows"), "window").where(place != F.col("first"))
    return later.select("row", "start", F.lit(1).cast("long").alias("windows"))


def cut_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Null counts as empty. Strings
    are judged on the input, not on what is left, and never cross documents. ``n_spans`` counts the
    removed runs. Rows equal in ``doc_id`` and ``text`` count as one document. Of different texts
    with one ``doc_id``, a hash decides which is earlier. ``length`` must be 48 to 1000.
    """
    if not 48 <= length <= 1000:
        raise ValueError("length must be 48 to 1000")
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.xxhash64("text").alias("same"))
    order = F.struct("doc_id", "row")
    firsts = rows.groupBy("same").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    copies = firsts.where("first <> last").select("same", F.col("first.row").alias("first_row"))
    copies = rows.select("same", "row").join(copies, "same").where("row <> first_row").select("row").distinct()

    named = rows.select("row", "text").mapInArrow(naming(length), "name long, row long, start long, windows long, times long")
    repeated = named.groupBy("name").agg(F.sum("times").alias("all")).where("all > 1").select("name")
    # Stored, like other sides of joins below, so that these can split a name that many documents share.
    parts = named.join(stored(repeated, "repeated_names"), "name").groupBy("row").agg(F.collect_set(F.struct("name", "start", "windows", "times")).alias("parts"))
    parts = parts.join(copies, "row", "left_anti")
    live = stored(rows.select("doc_id", "row", "text").join(parts, "row").dropDuplicates(["row"]), "repeating_texts")

    place = F.struct("doc_id", "row", "start")
    hashed = stored(live.mapInArrow(digesting(length, False), STRETCH.format("long", "times long")), "stretches")
    first = hashed.groupBy("name", "content").agg(F.min(F.struct("doc_id", "row", "start", "windows", "times")).alias("first"))
    first = stored(first, "first_stretches")
    later = hashed.join(first, ["name", "content"]).where(place != F.struct("first.doc_id", "first.row", "first.start"))
    wide = (F.sum(F.col("first.windows") + length) > NAME_BYTES).alias("wide")
    several = first.groupBy("name").agg(F.sum("first.times").alias("all"), wide).where("all > 1").select("name", "wide")
    several = first.join(stored(several, "names"), "name").select("first.row", F.struct("name", "first.start", "first.windows", "wide").alias("part"))
    sorted_parts = several.groupBy("row").agg(F.collect_list("part").cast(PARTS).alias("parts"))
    contents = live.drop("parts").join(sorted_parts, "row").select("doc_id", "row", "text", "parts")
    contents = stored(contents.mapInArrow(digesting(length, True), STRETCH.format("binary", "wide boolean")), "contents")
    blocks = contents.where("not wide").repartition("name").sortWithinPartitions("name")
    copied = blocks.mapInArrow(sorting(length), "row long, start long, windows long")

    copied = copied.union(later_windows(contents.where("wide"), length))
    found = copied.union(later.select("row", "start", "windows")).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    marks = found.join(copies.withColumn("copy", F.lit(True)), "row", "full")
    marked = rows.select("doc_id", "row", "text").join(marks, "row", "left").select("doc_id", "text", "parts", F.coalesce("copy", F.lit(False)).alias("copy"))
    return marked.mapInArrow(cutting(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """Numbers of bytes, removed bytes and removed runs of each text, and the SHA-256 of what is kept."""
    cut = cut_repeated_bytes(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
