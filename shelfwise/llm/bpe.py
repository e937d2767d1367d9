"""Exact BPE encoding by dynamic programming over word prefixes, and decoding.

Two tokens are *compatible* if encoding their joined bytes gives back just these two. A
sequence is what BPE's merges produce exactly when all its neighbours are compatible, so
every prefix of a word has one last token: the token ending there that is compatible with
the last token of the prefix before it. An Aho-Corasick automaton over the vocabulary lists
the tokens ending at each position, one pass stores the last token of every prefix, and
following these back from the end of the word gives its ids. No merge is ever replayed.

Words are encoded once per batch of documents, and their ids are joined back by position.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfwise.llm.text_arrays import LOWER, after_letters, gather_runs, slices, split_words, texts_of, word_strings

REMEMBERED = 500_000
WORD_END = "</w>"
NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCoder:
    """Encodes and decodes with a lower-casing word BPE file (``</w>`` marks word ends)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()
        vocab = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        either = "(" + "|".join(map(regex.escape, self.specials)) + ")"
        self.special = regex.compile(either) if self.specials else None
        self.special_bytes = regex.compile(either.encode()) if self.specials else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, (left, right) in enumerate(spec["model"]["merges"]):
            pair = vocab[left], vocab[right]
            self.rank[pair] = r
            self.parts[vocab[left + right]] = (*pair, r)
        self.known: dict[str, list[int]] = {}
        self.checked: dict[int, bool] = {}
        self.matches = self._automaton(vocab)
        strings = [b""] * (max([*vocab.values(), *self.specials.values()]) + 1)
        for text, i in (vocab | self.specials).items():
            strings[i] = text.encode() + b" "
        self.token_bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def _automaton(self, vocab: dict[str, int]) -> ahocorasick.Automaton:
        to_byte = byte_alphabet()
        automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            if i in self.parts and self.first_merge(*self.parts[i][:2]) != self.parts[i][2]:
                continue  # merges never build it from its own bytes
            ends = text.endswith(WORD_END)
            symbols = [to_byte[c] for c in (text.removesuffix(WORD_END) if ends else text)]
            if ends:
                symbols[-1] += 256
            automaton.add_word("".join(map(chr, symbols)), (i, len(symbols)))
        automaton.make_automaton()
        return automaton

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one end of a token while it is built, each with the rank of the merge that ends it."""
        found, until = [(token, NEVER)], self.parts.get(token)
        while until:
            token = until[side]
            found.append((token, until[2]))
            until = self.parts.get(token)
        return found

    def first_merge(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two tokens; NEVER if none happens."""
        first = NEVER
        for a, a_until in self.edge(left, 1):
            for b, b_until in self.edge(right, 0):
                r = self.rank.get((a, b), NEVER)
                if r < a_until and r <= b_until:  # of equal merges the left one comes first
                    first = min(first, r)
        return first

    def compatible(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        if (known := self.checked.get(pair)) is None:
            known = self.checked[pair] = self.first_merge(left, right) == NEVER
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token."""
        symbols = word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        last: list[tuple[int, int] | None] = [None] * len(symbols)
        checked, compatible = self.checked, self.compatible
        for end, (token, size) in self.matches.iter(symbols):
            if last[end] is None:
                before = end - size
                if before >= 0:
                    if (previous := last[before]) is None:
                        continue
                    ok = checked.get(previous[0] << 32 | token)
                    if not (compatible(previous[0], token) if ok is None else ok):
                        continue
                last[end] = token, before
        ids, at = [], len(symbols) - 1
        while at >= 0:
            token, at = last[at]
            ids.append(token)
        ids.reverse()
        return ids

    def encode_piece(self, piece: str, special: bool) -> list[int]:
        """Ids of a text without white space; ``special``: it may hold special tokens' strings."""
        if special:
            parts = [p for p in self.special.split(piece) if p]
            return [i for p in parts for i in ([self.specials[p]] if p in self.specials else self.encode_piece(p, False))]
        piece = piece.lower() if max(piece) < "\u0100" else self.library.normalizer.normalize_str(piece)
        if piece.isalpha():
            return self.encode_word(piece)
        return [i for w in self.words.findall(piece) for i in self.encode_word(w)]

    def encode_pieces(self, pieces: list[str], special: bool) -> Iterator[list[int]]:
        return (self.encode_piece(p, special) for p in pieces)

    def encode_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their bounds. Null counts as empty."""
        texts = texts_of(column)
        special = bool(self.special_bytes and self.special_bytes.search(texts.data))
        if special:
            data, words = texts.data, split_words(texts)
        else:
            data, words = LOWER[texts.data], split_words(texts, after_letters(texts.data))
        pieces = word_strings(data, words).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.checked) > REMEMBERED:
            self.checked = {}
        known = {} if special else self.known
        new = [p for p in distinct if p not in known]
        known.update((p, array("H", ids)) for p, ids in zip(new, self.encode_pieces(new, special)))
        coded = [known[p] for p in distinct]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))])
        flat = np.frombuffer(b"".join(coded), np.uint16).astype(np.uint32)
        ids, ends = gather_runs(flat, bounds, pieces.indices.to_numpy())
        return ids, ends[words.bounds]

    def decode(self, ids: np.ndarray) -> memoryview:
        """UTF-8 text of the ids: their strings joined by spaces."""
        return gather_runs(self.token_bytes, self.token_bounds, ids)[0][:-1].data


class LibraryCoder(WordCoder):
    """Leaves the encoding of distinct words to the tokenizers library."""

    def _automaton(self, vocab: dict[str, int]) -> None:
        return None

    def encode_pieces(self, pieces: list[str], special: bool) -> Iterator[list[int]]:
        for i in range(0, len(pieces), 10_000):
            for found in self.library.encode_batch_fast(pieces[i : i + 10_000], add_special_tokens=False):
                yield found.ids


@cache
def library_coder(tokenizer_file: str) -> LibraryCoder:
    return LibraryCoder(tokenizer_file)


@cache
def word_coder(tokenizer_file: str) -> WordCoder:
    return WordCoder(tokenizer_file)


def digesting(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer_file)
        for batch in slices(batches, most=8 << 20):
            ids, bounds = coder.encode_texts(batch.column("text"))
            runs = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(bounds)),
                    pa.array([hashlib.sha256(r.astype("<u4").data).hexdigest() for r in runs]),
                    pa.array([hashlib.sha256(coder.decode(r)).hexdigest() for r in runs]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digest


def encoding(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer_file)
        for batch in slices(batches):
            ids, bounds = coder.encode_texts(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
            decoded = pa.array([bytes(coder.decode(ids[a:b])).decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())
            yield pa.record_batch([batch.column("doc_id"), lists, decoded], names=["doc_id", "ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of each text and the text ``decoded`` from them.

    One row comes out per row in. Null and empty texts have no ids and decode to an empty
    text. Ids equal those of the tokenizers library without added tokens; special tokens'
    strings inside a text become their ids. The file has no decoder, so decoding joins the
    tokens' strings by spaces, as the library does.
    """
    return docs.select("doc_id", "text").mapInArrow(encoding(tokenizer_file), "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text.

    The same ids and text as ``encode_documents``, reduced to digests within the task, so that
    encodings of a large corpus can be compared without storing them.
    """
    return docs.select("doc_id", "text").mapInArrow(
        digesting(tokenizer_file), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
