"""Remove passages that an earlier document already has, found by recompression.

Recompression rewrites a text in rounds: runs of one word, then pairs of
neighbours, become new symbols.  A symbol's name is computed from its parts
alone, so it is the same in every document, and so is the cut between
symbols wherever enough surrounding words are equal.  Every window of words
therefore picks the same symbol from its inside wherever it stands.

Symbols that several documents have reveal where windows may repeat.  Only
these windows are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.store import discard, written
from barsmith.llm.words import Words, find_words, mix, sequence_hashes, slices, span_hashes

WINDOW_WORDS = 13
PAIR_ROUNDS = 2


def _runs(name: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name each longest run of equal words; it depends on the word before and the one after too."""
    start = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | edge[1:-1]]))
    size = np.diff(np.append(start, len(name)))
    named = np.where(size > 1, mix(name[start] + size.astype(np.uint64)), name[start])
    return named, start - 1, start + size, np.append(edge[start], True)


def _pairs(name: np.ndarray, lo: np.ndarray, hi: np.ndarray, edge: np.ndarray, number: int) -> tuple[np.ndarray, ...]:
    """Name each pair of a left symbol and a right symbol; which of the two a symbol is depends on its name."""
    left = (mix(name + np.uint64(number)) >> np.uint64(63)).astype(bool)
    joins = np.append(left[:-1] & ~left[1:] & ~edge[1:-1], False)
    after = np.concatenate([[False], joins[:-1]])
    partner = np.concatenate([name[1:], name[-1:]])
    named = np.where(joins, mix(mix(name + np.uint64(number)) + partner), name)
    # A symbol that found no partner depends on the neighbour that refused.
    next_hi, before_lo = np.concatenate([hi[1:], hi[-1:]]), np.concatenate([lo[:1], lo[:-1]])
    right = np.where(joins | left, np.where(edge[1:], hi + 1, next_hi), hi)
    lone = ~left & ~after
    start = np.where(lone, np.where(edge[:-1], lo - 1, before_lo), lo)
    kept = ~after
    return named[kept], start[kept], right[kept], np.append(edge[:-1][kept], True)


def chosen_symbols(words: Words, window: int = WINDOW_WORDS, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window within one text, and the symbol that stands for the window.

    Each symbol is named once more by all the words it depends on, which tells
    frequent word pairs in different surroundings apart.  The window picks the
    smallest name among the symbols that depend on words of the window alone.
    A window without such a symbol stands for itself.
    """
    n = len(words.hash)
    start = np.flatnonzero(np.arange(n) + window <= words.ends())
    if not len(start):
        return start, np.zeros(0, np.uint64)
    edge = np.zeros(n + 1, bool)
    edge[words.first] = True
    symbols = _runs(words.hash, edge)
    for number in range(1, rounds + 1):
        symbols = _pairs(*symbols, number)
    _, lo, hi, _ = symbols
    name = span_hashes(words.hash, np.maximum(lo, 0), np.minimum(hi + 1, n))
    first = np.searchsorted(lo, start)
    count = np.searchsorted(hi, start + window - 1, "right") - first
    least = [name]
    while 2 ** len(least) <= window:
        step = 2 ** (len(least) - 1)
        least.append(np.append(np.minimum(least[-1][:-step], least[-1][step:]), least[-1][-step:]) if len(name) > step else least[-1])
    chosen = sequence_hashes(words.hash, window)[start]
    for k, row in enumerate(least):
        own = (count >= 2**k) & ((count < 2 ** (k + 1)) | (k == len(least) - 1))
        chosen[own] = np.minimum(row[first[own]], row[first[own] + count[own] - 2**k])
    return start, chosen


def _profile(window: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            start, chosen = chosen_symbols(words, window)
            text = words.text_of()[start]
            fresh = np.ones(len(start), bool)
            fresh[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
            offsets = np.searchsorted(text[fresh], np.arange(batch.num_rows + 1)).astype(np.int32)
            digests = [
                hashlib.sha256(b" ".join(words.data[a:b].tobytes().split())).hexdigest()
                for a, b in zip(words.text_at[:-1], words.text_at[1:], strict=True)
            ] if len(words.text_at) > 1 else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(words.counts(), pa.int64()), pa.array(digests), pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen[fresh].view(np.int64)))],
                ["id", "text_key", "n_words", "digest", "symbols"],
            )

    return profile


def _suspects(window: int):
    """Windows that stand for a shared symbol."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            start, chosen = chosen_symbols(words, window)
            text = words.text_of()[start]
            shared = batch.column("symbols")
            hit = np.zeros(len(start), bool)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for k in range(batch.num_rows):
                known = np.sort(shared[k].values.to_numpy().view(np.uint64))
                own = chosen[at[k] : at[k + 1]]
                hit[at[k] : at[k + 1]] = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
            start, chosen, text = start[hit], chosen[hit], text[hit]
            whole = sequence_hashes(words.hash, window, seed=window)[start] if len(start) else chosen
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), batch.column("part").take(pa.array(text)), pa.array((start - words.first[text]).astype(np.int32)), pa.array(chosen.view(np.int64)), pa.array(whole.view(np.int64))],
                ["id", "part", "start", "symbol", "window"],
            )

    return suspects


def _cut(window: int):
    """Leave out the words that the windows at ``starts`` cover, with the white space among them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            starts, n = batch.column("starts"), len(words.hash)
            begins = starts.flatten().to_numpy() + np.repeat(words.first[:-1], starts.value_lengths().to_numpy())
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, begins, 1)
            np.add.at(change, begins + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            edge = np.zeros(n + 1, bool)
            edge[words.first] = True
            opens = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
            closes = gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))
            keep = np.ones(len(words.data), bool)
            for start, stop in zip(words.start[opens], words.stop[closes], strict=True):
                keep[start:stop] = False
            for text in np.flatnonzero(removed == words.counts()):
                keep[words.text_at[text] : words.text_at[text + 1]] = False
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.text_at].astype(np.int32)
            kept = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(removed, pa.int64()), kept], ["id", "text_key", "n_removed", "kept"])

    return cut


def text_key(text: Column) -> Column:
    """Tells the texts of rows with the same id apart."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def joined_words(text: Column) -> Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))


def find_repeats(documents: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Documents with repeated passages, and the sizes of all.

    A word is removed if a window of ``window`` words around it also starts in
    a document with a smaller id.  Words are runs without ASCII white space,
    compared as they are.  Windows are judged on the texts as given, not on
    what is left of them.

    The first table has one row for each document that loses words:
    ``doc_id``, ``text_key``, ``n_removed`` and ``kept``, the text without the removed words
    and the white space among them; all other white space stays.  If no word is
    left, ``kept`` is empty.  The second has ``doc_id``, ``text_key``,
    ``n_words`` and ``digest``, the SHA-256 of all words joined by single spaces, for every row
    of ``documents``.  Null and
    short texts have no window and lose nothing.  Rows that repeat a
    ``doc_id`` never remove each other's words; each of their different texts is
    a document of its own, so join on ``doc_id`` and ``text_key``.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("text_key", text_key(F.col("text")))
    profiles = written(texts.mapInArrow(_profile(window), "id long, text_key long, n_words long, digest string, symbols array<long>"), "passage-symbols")
    sizes = written(profiles.select("id", "text_key", "n_words", "digest"), "passage-sizes")
    # Ids with several texts; only their windows carry the key of the text, which would swell the exchange of all others.
    mixed = sizes.groupBy("id").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most")).where("least < most")
    mixed = written(mixed.select("id", F.lit(True).alias("mixed")), "passage-mixed")
    # A copy of an earlier document loses everything and has no window that is not in that document.
    earliest = sizes.where(F.col("n_words") >= window).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = written(sizes.join(earliest, "digest").where("id > first").select("id", "text_key", "n_words").join(mixed, "id", "left_anti"), "passage-copies")
    symbols = profiles.select("id", F.explode("symbols").alias("symbol"))
    shared = symbols.groupBy("symbol").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("symbol")
    shared = written(shared, "passage-shared")
    suspected = symbols.join(shared.hint("merge"), "symbol", "left_semi").groupBy("id").agg(F.collect_set("symbol").alias("symbols")).join(copies, "id", "left_anti").join(mixed, "id", "left")
    # The list of suspects grows with the corpus, so it is never broadcast.
    suspects = written(suspected, "passage-suspects")
    # Symbols are exchanged no more, and the texts that follow need the disk.
    discard(profiles)
    discard(shared)
    affected = texts.join(suspects.hint("merge"), "id")
    affected = written(affected.withColumn("part", F.when(F.col("mixed"), F.col("text_key")).otherwise(0)).drop("mixed"), "passage-texts")
    discard(suspects)
    windows = affected.mapInArrow(_suspects(window), "id long, part long, start int, symbol long, window long")
    origin = windows.groupBy("symbol", "window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("symbol", "window", "first")
    origin = written(origin, "passage-origins").hint("merge")
    repeated = windows.join(origin, ["symbol", "window"]).where("id > first").groupBy("id", "part").agg(F.collect_set("start").alias("starts"))
    repeated = written(repeated, "passage-repeats").hint("merge")
    found = affected.select("id", "part", "text_key", "text").join(repeated, ["id", "part"]).dropDuplicates(["id", "part"])
    changed = found.mapInArrow(_cut(window), "id long, text_key long, n_removed long, kept string")
    whole = copies.select("id", "text_key", F.col("n_words").alias("n_removed"), F.lit("").alias("kept")).distinct()
    return changed.unionByName(whole).withColumnRenamed("id", doc_id), sizes.withColumnRenamed("id", doc_id)
