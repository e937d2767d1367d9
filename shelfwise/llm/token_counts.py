"""Token counts of documents without encoding whole texts.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with its leading
space, a number, a run of punctuation or white space) and merges bytes only inside them. So
a text's count is the sum over its pre-tokens. Each batch of documents is reduced to its
distinct pre-tokens, each of those is counted once, and the counts are joined back to the
documents' pre-token frequencies and summed. No token ids are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfwise.llm.text_arrays import SPACE, Texts, after_letters, segment_reduce, slices, spans_as_strings, texts_of

#: How byte-level BPE vocabularies of this family cut a text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

REMEMBERED = 500_000


def chunk_bounds(texts: Texts, at_punctuation: bool) -> np.ndarray:
    """Where texts may be cut without changing their pre-tokens.

    A pre-token never goes on from a visible character into white space, nor from a letter into
    punctuation. After a character that may be Unicode white space, or is close to it in UTF-8,
    nothing is cut.
    """
    data = texts.data
    if not len(data):
        return np.zeros(1, np.int64)
    cut = np.zeros(len(data), bool)
    cut[1:] = SPACE[data[1:]] & (data[:-1] > 0x20)
    cut[2:] &= ~((data[:-2] == 0xC2) & ((data[1:-1] == 0x85) | (data[1:-1] == 0xA0)))
    cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    if at_punctuation:
        cut |= after_letters(data)
    cut[texts.bounds[:-1][texts.bounds[:-1] < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class PieceCounter:
    """Counts the pieces of pre-tokens, remembering a bounded number of them."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added)).encode()) if added else None
        self.known: dict[str, int] = {}

    def pieces(self, pre_tokens: list[str]) -> np.ndarray:
        new = [p for p in pre_tokens if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = pre_tokens
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        return np.fromiter(map(self.known.__getitem__, pre_tokens), np.int64, len(pre_tokens))

    def chunks(self, chunks: list[str], added: bool) -> np.ndarray:
        """Pieces of each chunk: the sum over its pre-tokens, each counted once.

        ``added``: special tokens' strings may occur; chunks with one go to the library whole.
        """
        found = [[c] if added and self.added.search(c.encode()) else PRE_TOKENS.findall(c) for c in chunks]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        tokens = pa.array([t for f in found for t in f], pa.large_string()).dictionary_encode()
        return segment_reduce(np.add, self.pieces(tokens.dictionary.to_pylist())[tokens.indices.to_numpy()], bounds)


@cache
def piece_counter(tokenizer_file: str) -> PieceCounter:
    return PieceCounter(tokenizer_file)


def count_texts(column: pa.Array, counter: PieceCounter) -> np.ndarray:
    """Token count of each text of a column; null counts as empty."""
    texts = texts_of(column)
    added = bool(counter.added and counter.added.search(texts.data))
    bounds = chunk_bounds(texts, at_punctuation=not added)
    chunks = spans_as_strings(texts.data, bounds).dictionary_encode()
    if not len(chunks):
        return np.zeros(len(texts), np.int64)
    per_chunk = counter.chunks(chunks.dictionary.to_pylist(), added)[chunks.indices.to_numpy()]
    return segment_reduce(np.add, per_chunk, np.searchsorted(bounds[:-1], texts.bounds))


def counting(tokenizer_file: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_file)
        for batch in slices(batches, most=8 << 20):
            text = batch.column("text")
            n_tokens = count_texts(text, counter)
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. One row comes out per
    row in, repeated rows included. Null and empty texts have 0 tokens. Tokens are those the
    tokenizers library gives without begin, end or other added tokens; the strings of special
    tokens inside a text count as one token each, which is that library's default.
    ``tokenizer_file`` must be readable on every executor.
    """
    return docs.select("doc_id", "text").mapInArrow(
        counting(tokenizer_file, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
