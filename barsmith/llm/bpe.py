"""Exact byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has exactly one correct encoding, and so one last token.
For each end position an automaton with suffix links over the vocabulary lists
the tokens that end there.  The last token is the one that can follow the last
token of the prefix before it, which depends on this pair alone.  Prefixes are
solved when a longer one asks for them, each once.  Following the last tokens
back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import math
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.pieces import PieceEncoder, byte_letters
from barsmith.llm.words import slices

MOST_PAIRS = 1_000_000
"""Pairs whose verdict is remembered; beyond that the memory starts anew."""


class BpeVocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary file (its JSON text)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merge_rank[pair] = rank
            self.made_by.setdefault(ids[left + right], (*pair, rank))
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict[int, list[tuple[int, float]]], ...] = {}, {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for token, content in self.bytes_of.items():
            if len(content) == 1 or token in self.made_by:
                found.add_word(content.decode("latin-1"), (token, len(content)))
        found.make_automaton()
        return found

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one edge of ``token`` while it was put together, each with the rank of the merge that ended it."""
        if token in self.edges[side]:
            return self.edges[side][token]
        edge = self.edges[side][token] = [(token, math.inf)]
        while token in self.made_by:
            until = self.made_by[token][2]
            token = self.made_by[token][side]
            edge.append((token, until))
        return edge

    def can_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens stay two tokens when their joined text is encoded.

        They do not if two tokens at the common edge could merge before either
        merged inwards.  Of equal merges the leftmost happens first.
        """
        if len(self.follows) > MOST_PAIRS:
            self.follows.clear()
        rank_of, starts, found = self.merge_rank.get, self._edge(pair[1], 0), True
        for a, a_until in self._edge(pair[0], 1):
            for b, b_until in starts:
                rank = rank_of((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    found = False
        self.follows[pair] = found
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word of the split pattern."""
        known, matches, size = self.follows.get, list(self.automaton.iter(word.decode("latin-1"))), len(word)
        tokens, starts, match = [-1] * size, [0] * size, [0] * size
        for i in range(len(matches) - 1, -1, -1):
            match[matches[i][0]] = i
        wanted = [size - 1] if size else []
        while wanted:
            end = wanted[-1]
            token, length = matches[match[end]][1]
            before = end - length
            if before >= 0:
                last = tokens[before]
                if last < 0:
                    wanted.append(before)
                    continue
                fits = known((last, token))
                if not (self.can_follow((last, token)) if fits is None else fits):
                    match[end] += 1
                    continue
            tokens[end], starts[end] = token, before
            wanted.pop()
        ids, end = [], size - 1
        while end >= 0:
            ids.append(tokens[end])
            end = starts[end]
        ids.reverse()
        return ids


def _id_lists(texts: Sequence[bytes]) -> pa.ListArray:
    """Ids of each text as a list."""
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in texts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), "<u4").astype(np.int32)))


class BpeCodec:
    """Encode texts to little-endian 32-bit ids, and decode them."""

    def __init__(self, definition: str) -> None:
        self.vocabulary = BpeVocabulary(definition)
        self.encode = PieceEncoder(self._words, self.vocabulary.special)
        contents = self.vocabulary.bytes_of
        self.contents = pa.array([contents.get(token) for token in range(max(contents) + 1)], pa.binary())

    def _words(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            ids = self.vocabulary.encode_word(word.encode())
            yield struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, texts: Sequence[bytes]) -> list[str]:
        """The text of each sequence of ids."""
        ids = _id_lists(texts)
        contents = pa.ListArray.from_arrays(ids.offsets, self.contents.take(ids.values))
        return [content.decode(errors="replace") for content in pc.binary_join(contents, b"").to_pylist()]


_CODECS: dict[str, BpeCodec] = {}


def _codec(definition: str) -> BpeCodec:
    """The codec of a vocabulary, built once in each Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(definition)
    return _CODECS[key]


def encode_documents(documents: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``ids`` (array of token ids) of every whole text.

    ``vocabulary_path`` is a vocabulary file on the driver; its content is
    sent to the tasks.  Special tokens are recognised in the texts, none are
    added.  Null texts count as empty and have no ids.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches):
            ids = _id_lists(codec.encode([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    return (
        documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(encode, "id long, ids array<int>")
        .withColumnRenamed("id", doc_id)
    )


def round_trip(documents: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    and ``decoded_sha256`` (of the decoded text in UTF-8), one row per row of
    ``documents``.  Null texts count as empty.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in slices(batches):
            ids = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            columns = [
                batch.column("id"),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(ids)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (
        documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
        .withColumnRenamed("id", doc_id)
    )
