"""Benchmark passages inside training documents, found by winnowed fingerprints.

A window of consecutive words keeps one fingerprint: the smallest hash among
the short word grams inside it.  Equal windows keep equal fingerprints, so a
join on fingerprints finds every shared window, and the hash of the whole
window in the same row settles whether the hit extends over all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import NOT_ALPHANUMERIC, Words, find_words, sequence_hashes, slices

WINDOW_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 20
"""The pre-filter of benchmark fingerprints has 2**20 slots, whatever the size of the benchmark."""

_ROWS = "id long, n_words long, start long, length int, fingerprint long, window long"


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _windows(words: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and winnowed fingerprint of every window that lies within one text."""
    if len(words.hash) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram = min(gram, length)
    kept = _smallest(sequence_hashes(words.hash, gram, seed=length), length - gram + 1)
    start = np.flatnonzero(np.arange(len(kept)) + length <= words.ends()[: len(kept)])
    return start, kept[start]


def _rows(ids: pa.Array, words: Words, text: np.ndarray, start: np.ndarray, length: int, fingerprint: np.ndarray) -> pa.RecordBatch:
    window = np.zeros(len(start), np.uint64)
    if len(start):
        at = words.hash[start[:, None] + np.arange(length)]
        for k in range(length):
            window = sequence_hashes(np.stack([window, at[:, k]], 1).ravel(), 2, seed=length)[::2]
    columns = [
        ids.take(pa.array(text)), pa.array(words.counts()[text]), pa.array(start - words.first[text]),
        pa.array(np.full(len(start), length, np.int32)), pa.array(fingerprint.view(np.int64)), pa.array(window.view(np.int64)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "start", "length", "fingerprint", "window"])


def _benchmark_windows(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            counts = words.counts()[words.text_of()]
            for size in range(1, length + 1):
                start, kept = _windows(words, size, gram)
                fits = counts[start] >= length if size == length else counts[start] == size
                yield _rows(batch.column("id"), words, words.text_of()[start[fits]], start[fits], size, kept[fits])

    return scan


def _document_windows(lengths: list[int], gram: int, known: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(known, np.uint8), bitorder="little").astype(bool)
        for batch in slices(batches):
            words = find_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            every = np.arange(batch.num_rows)
            nothing = np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts()), pa.array(nothing), pa.array(nothing.astype(np.int32)),
                 pa.array(words.first[:-1] + every), pa.array(nothing)],
                ["id", "n_words", "start", "length", "fingerprint", "window"],
            )
            for length in lengths:
                start, kept = _windows(words, length, gram)
                hit = table[kept & np.uint64(len(table) - 1)]
                start, kept = start[hit], kept[hit]
                yield _rows(batch.column("id"), words, words.text_of()[start], start, length, kept)

    return scan


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Words of each document that lie in a window of some benchmark text.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case
    of A-Z does not matter.  An item of fewer than ``window`` words is one
    window as a whole.  Returns one row per ``doc_id``: ``n_words``, ``n_hit``
    (words inside an occurrence of a window), ``spans`` (start and length of
    each occurrence, in words) and ``items`` (ids of the items found).

    Null and word-less texts have no words and match nothing; an empty
    benchmark matches nothing.  Rows that repeat a ``doc_id`` count as copies
    of one document.  Items with equal texts are all reported; a null
    ``item_id`` adds to ``n_hit`` but not to ``items``.  Other columns of the
    inputs are ignored.
    """
    tests = (
        benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
        .withColumn("id", F.xxhash64("item"))
    )
    names = tests.select("id", "item").distinct()
    windows = tests.select("id", "text").mapInArrow(_benchmark_windows(window, gram), _ROWS)
    found = (
        windows.select("id", "length", "fingerprint", "window").distinct()
        .join(names, "id")
        .groupBy("length", "fingerprint", "window")
        .agg(F.collect_set("item").alias("owners"))
    )
    slots = windows.select("length", F.col("fingerprint").bitwiseAND((1 << FILTER_BITS) - 1).alias("slot")).distinct().toArrow()
    known = np.zeros(1 << FILTER_BITS, bool)
    known[slots["slot"].to_numpy()] = True
    lengths = sorted(set(slots["length"].to_pylist()))
    scan = _document_windows(lengths, gram, np.packbits(known, bitorder="little").tobytes())
    seen = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(scan, _ROWS)
    span = F.when(F.col("owners").isNotNull(), F.struct("start", "length"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done.stop, s.start + s.length).alias("stop"),
            (done.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(done.stop, s.start))).alias("n"),
        ),
        lambda done: done.n,
    )
    return (
        seen.join(found, ["length", "fingerprint", "window"], "left")
        .groupBy("id")
        .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"), F.array_distinct(F.flatten(F.collect_set("owners"))).alias("items"))
        .select(F.col("id").alias(doc_id), "n_words", covered.alias("n_hit"), "spans", "items")
    )
