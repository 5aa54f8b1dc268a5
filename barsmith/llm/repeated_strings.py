"""Remove long byte strings that occur more than once, by prefix-free parsing.

A rolling hash picks triggers that cut every text into phrases.  The choice
depends on a few bytes after each position only, so equal strings are cut at
equal places wherever they stand, and repetitive text has few different
phrases.  A position in the corpus is then a suffix of a phrase followed by a
suffix of the sequence of phrases.  Bringing equal positions together needs no
order of all texts:

* Phrase sequences are named by the bytes they start with.  A phrase that
  repeats with all that follows it in the window settles all positions in it.
* Where only what follows repeats, the suffixes of the phrase are compared one
  by one, and each different phrase takes part once.

Names are 64-bit hashes.  They stand for ranks in the suffix order, of which
only equality matters here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.store import written
from barsmith.llm.words import mix, slices, span_hashes, utf8

WINDOW_BYTES = 400
REACH = 64
"""Positions after which the next trigger comes at the latest; a power of two."""

GRAM_BYTES = 8
BLOCK_BYTES = 1 << 20


@dataclass
class _Phrases:
    """Phrases of one block: the window starts ``first`` to ``last`` that have the same next trigger."""

    data: np.ndarray
    at: int
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray

    def names(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """What all windows of a phrase have in common from the trigger on, and the phrase with all its windows."""
        n = len(self.first)
        starts = np.concatenate([self.trigger, self.first])
        stops = np.concatenate([self.trigger + window - REACH + 1, self.last + window])
        both = span_hashes(self.data, starts, stops)
        return both[:n], both[n:]

    def windows(self, window: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every window start in the chosen phrases, and the name of its window."""
        size = (self.last - self.first + 1)[chosen]
        start = np.arange(size.sum()) + np.repeat(self.first[chosen] - np.cumsum(size) + size, size)
        return start, span_hashes(self.data, start, start + window)


def _next_trigger(data: np.ndarray, n: int) -> np.ndarray:
    """For each of the first ``n`` positions, how far the next trigger is: the last smallest hash among ``REACH``."""
    gram, size = data.astype(np.uint64), 1
    while size < GRAM_BYTES:
        gram = gram[:-size] | (gram[size:] << np.uint64(8 * size))
        size *= 2
    least = (mix(gram[: n + REACH - 1]) >> np.uint64(32)).astype(np.uint32)
    far, step = np.zeros(len(least), np.uint8), 1
    while step < REACH:
        later = least[step:] <= least[:-step]
        far = np.where(later, far[step:] + np.uint8(step), far[:-step])
        least = np.minimum(least[step:], least[:-step])
        step *= 2
    return far


def _phrases(data: np.ndarray, text_at: np.ndarray, window: int, block_bytes: int) -> Iterator[_Phrases]:
    """Phrases of joined texts, block by block, so that a long text needs no more memory than its bytes.

    A text longer than a block is searched alone, so its blocks are the same
    each time.  A phrase that a block's end cuts has another name than
    elsewhere; its positions are then compared one by one.
    """
    for at in range(0, len(data) - window + 1, block_bytes):
        block = data[at : at + block_bytes + window - 1]
        n = len(block) - window + 1
        fits = np.ones(n, bool)
        low, high = np.searchsorted(text_at, [at + 1, at + len(block)])
        for end in text_at[low : high + 1] - at:
            fits[max(0, end - window + 1) : max(0, end)] = False
        start = np.flatnonzero(fits)
        if not len(start):
            continue
        trigger = start + _next_trigger(block, n)[start]
        fresh = np.append(True, trigger[1:] != trigger[:-1])
        yield _Phrases(block, at, start[fresh], start[np.append(fresh[1:], True)], trigger[fresh])


def _text_name(data: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profile(window: int, block_bytes: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=block_bytes):
            data, text_at = utf8(batch.column("text"))
            found = [(p.at + p.first, *p.names(window)) for p in _phrases(data, text_at, window, block_bytes)]
            first, follows, phrase = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 3
            pairs = pa.StructArray.from_arrays([pa.array(follows.view(np.int64)), pa.array(phrase.view(np.int64))], ["follows", "phrase"])
            offsets = np.searchsorted(first, text_at).astype(np.int32)
            names = [_text_name(data[a:b]) for a, b in zip(text_at[:-1], text_at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(text_at)), pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
                ["id", "n_bytes", "name", "phrases"],
            )

    return profile


def _known(lists: pa.Array) -> np.ndarray:
    return np.unique(lists.flatten().to_numpy().view(np.uint64)) if lists.null_count < len(lists) else np.zeros(0, np.uint64)


def _suffixes(window: int, block_bytes: int):
    """Windows of the phrases in ``phrases``, each phrase once."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=block_bytes):
            data, text_at = utf8(batch.column("text"))
            wanted = _known(batch.column("phrases"))
            for block in _phrases(data, text_at, window, block_bytes):
                _, phrase = block.names(window)
                once = np.zeros(len(phrase), bool)
                once[np.unique(phrase, return_index=True)[1]] = True
                chosen = np.isin(phrase, wanted) & once
                wanted = np.setdiff1d(wanted, phrase[chosen])
                start, name = block.windows(window, chosen)
                row = np.searchsorted(text_at, start + block.at, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), pa.array(name.view(np.int64))], ["id", "name"])

    return suffixes


def _cut(window: int, block_bytes: int):
    """Leave out the bytes of windows, phrases and texts whose names are in ``repeated``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=block_bytes):
            data, text_at = utf8(batch.column("text"))
            known, marked = _known(batch.column("repeated")), batch.column("repeated").is_valid().to_numpy(zero_copy_only=False)
            gone = np.zeros(len(data), bool)
            for row in np.flatnonzero(marked):
                a, b = text_at[row], text_at[row + 1]
                gone[a:b] = np.isin(np.int64(_text_name(data[a:b])).astype(np.uint64), known)
            for block in _phrases(data, text_at, window, block_bytes) if len(known) else ():
                ours = marked[np.searchsorted(text_at, block.first + block.at, "right") - 1]
                settled = np.isin(block.names(window)[1], known)
                start, name = block.windows(window, ours & ~settled)
                start = start[np.isin(name, known)]
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, np.concatenate([block.first[settled], start]), 1)
                np.add.at(change, np.concatenate([block.last[settled], start]) + window, -1)
                gone[block.at : block.at + len(block.data)] |= np.cumsum(change[:-1]) > 0
            opens = gone & ~np.concatenate([[False], gone[:-1]])
            edge = text_at[:-1][np.diff(text_at) > 0]
            opens[edge] = gone[edge]
            kept_at = np.concatenate([[0], np.cumsum(~gone)])[text_at]
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept_at.astype(np.int32)), pa.py_buffer(data[~gone])])
            n_bytes = np.diff(text_at)
            spans = np.diff(np.concatenate([[0], np.cumsum(opens)])[text_at])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_bytes), pa.array(n_bytes - np.diff(kept_at)), pa.array(spans), kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_strings(
    documents: DataFrame, window: int = WINDOW_BYTES, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    A byte goes if a string of ``window`` bytes around it also starts anywhere
    else, in the same document or another; the first occurrence goes too.
    Strings are judged on the texts as given, and never cross documents.

    Returns one row per row of ``documents``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (longest removed runs) and ``kept``, the bytes
    left, which may begin or end inside a character.  Null texts count as
    empty; texts shorter than ``window`` stay whole.  Repeated rows are
    documents of their own, so long ones remove each other.  A row without an
    id keeps its text, but others lose strings that it has.  Other columns are
    ignored.  ``window`` must be at least twice ``REACH``.  Texts are searched ``block_bytes`` at a
    time, so a long one needs little more memory than its bytes.
    """
    if window < 2 * REACH:
        raise ValueError(f"window must be at least {2 * REACH} bytes, not {window}")
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    profile = written(texts.mapInArrow(_profile(window, block_bytes), "id long, n_bytes long, name long, phrases array<struct<follows: long, phrase: long>>"), "string-phrases")
    sizes = profile.where(F.col("n_bytes") >= window).select("id", "n_bytes", "name")
    twins = sizes.groupBy("n_bytes", "name").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    twins = written(sizes.join(twins, ["n_bytes", "name"]).select("id", "name", "first"), "string-twins")
    # Of equal texts one stays in the search, so that others find their strings in it.
    phrases = profile.select("id", "phrases").join(twins.where("id > first").select("id").distinct(), "id", "left_anti").select("id", F.inline("phrases"))
    # These lists grow with the corpus, so they are never broadcast.
    follows = written(phrases.groupBy("follows").agg(F.count("*").alias("n")).where("n > 1").select("follows"), "string-follows").hint("merge")
    phrases = written(phrases.join(follows, "follows", "left_semi"), "string-candidates")
    kinds = written(phrases.groupBy("follows", "phrase").agg(F.count("*").alias("n"), F.min("id").alias("id")), "string-kinds")
    settled = phrases.join(kinds.where("n > 1").select("phrase").hint("merge"), "phrase", "left_semi").select("id", F.col("phrase").alias("name"))
    several = kinds.groupBy("follows").agg(F.count("*").alias("n")).where("n > 1").select("follows").hint("merge")
    open_kinds = kinds.join(several, "follows", "left_semi").groupBy("id").agg(F.collect_list("phrase").alias("phrases"))
    windows = written(texts.join(written(open_kinds, "string-open").hint("merge"), "id").mapInArrow(_suffixes(window, block_bytes), "id long, name long"), "string-windows")
    again = written(windows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "string-repeats").hint("merge")
    marks = windows.join(again, "name", "left_semi").select("id", "name").unionByName(settled).unionByName(twins.select("id", "name"))
    marks = written(marks.groupBy("id").agg(F.collect_set("name").alias("repeated")), "string-marks").hint("merge")
    out = texts.join(marks, "id", "left").mapInArrow(_cut(window, block_bytes), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", doc_id)
