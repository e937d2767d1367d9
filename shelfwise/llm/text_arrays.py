"""Whole Arrow batches of texts as flat arrays of words, runs and hashes.

Everything here works on the UTF-8 bytes of many texts at once, so cost per word is a few
array operations instead of a Python call. Batches are cut into slices of bounded size
first; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[0x21:0x7F] = ~LETTER[0x21:0x7F]
PUNCTUATION[ord("0") : ord("9") + 1] = False

_seeds = np.random.Generator(np.random.PCG64(20220101))
BYTE_CODES = _seeds.integers(1, 2**64, 256, dtype=np.uint64)
LETTER_BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 3)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F & ~7 | 3)


@dataclass
class Texts:
    """Texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes behind a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` text bytes (or one text, if that is longer)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = texts_of(batch.column(column)).bounds
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
            end = min(end, start + 4096, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def after_letters(data: np.ndarray) -> np.ndarray:
    """Marks ASCII punctuation that directly follows an ASCII or accented Latin letter.

    Tokenizers that keep letters and punctuation apart always cut there.
    """
    found = np.zeros(len(data), bool)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    found[1:] = PUNCTUATION[data[1:]] & (LETTER[data[:-1]] | latin[:-1])
    return found


def split_words(texts: Texts, borders: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes other than ASCII white space, never across texts.

    ``borders`` marks further bytes at which a new word starts.
    """
    inside = ~SPACE[texts.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    edges = texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    if borders is not None:
        before[borders] = False
        after[:-1] &= ~borders[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below at least ``size``."""
    return _powers(int(base), 1 << max(10, int(size - 1).bit_length() if size > 1 else 0))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def word_hashes(data: np.ndarray, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lower-cased if asked."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    firsts = np.cumsum(lengths) - lengths
    inside = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    letters = data[inside + np.repeat(words.starts, lengths)]
    codes = BYTE_CODES[LOWER[letters] if lower else letters]
    codes *= powers(LETTER_BASE, int(lengths.max()))[inside]
    return mix(np.add.reduceat(codes, firsts))


def run_hashes(items: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive items within each group.

    A group with fewer items gives one run of all its items, an empty group none. Returns
    the hashes, each run's first item and the group bounds in the runs.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.arange(run_bounds[-1]) - np.repeat(run_bounds[:-1] - bounds[:-1], runs)
    group_end = np.repeat(bounds[1:], runs)
    scale = powers(WORD_BASE, size)
    hashes = np.zeros(len(firsts), np.uint64)
    for j in range(size):
        at = firsts + j
        hashes += np.where(at < group_end, items[np.minimum(at, max(len(items) - 1, 0))] * scale[j], np.uint64(0))
    return mix(hashes), firsts, run_bounds


def segment_reduce(how: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: int = 0) -> np.ndarray:
    """``how.reduce`` of each group of ``values``; groups without values give ``empty``."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        out[full] = how.reduceat(values, bounds[:-1][full])
    return out


def word_strings(data: np.ndarray, words: Words) -> pa.Array:
    """The words as an Arrow string column."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths)
    inside = np.arange(int(lengths.sum())) + np.repeat(words.starts - (ends - lengths), lengths)
    return spans_as_strings(data[inside], np.concatenate([[0], ends]))


def spans_as_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Adjacent spans of one byte array as an Arrow string column."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(np.ascontiguousarray(data)))


def gather_runs(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``picks`` of a flat array of runs, one after the other, and their bounds."""
    lengths = np.diff(bounds)[picks]
    ends = np.cumsum(lengths)
    at = np.arange(int(lengths.sum())) + np.repeat(bounds[picks] - (ends - lengths), lengths)
    return values[at], np.concatenate([[0], ends])
