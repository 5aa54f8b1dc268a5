"""Phrases whose words occur together more often than apart, mined set by set.

The corpus is a relation of occurrences: what starts at each word position, in
the order of the text.  Phrases of the next length come from joining the
relation with itself at adjacent positions of one piece of text.  They are
counted, and only occurrences of frequent phrases stay in the relation that
the following length starts from.

One row of the relation holds the sorted positions of some hundred thousand
words, so the join of neighbours needs no exchange.  Each row reports a phrase
once with its count, so no phrase, however frequent, has more rows than
the relation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.store import discard, written
from barsmith.llm.words import find_words, mix, slices

LEAST_COUNT = 10
LONGEST_PHRASE = 3
MOST_PHRASES = 2000
COVERED_PERCENT = 50
SLICE_WORDS = 1 << 17
"""A row of the relation ends with the piece of text that reaches so many words."""

SLICES_AT_ONCE = 16
"""Rows of the relation are long, so only a few are read at once."""

ROUNDS = 3
"""Phrases of several words are counted and matched by their keys in so many rounds; only one round's exchange is on disk at once."""

PIECE_ENDS = b".,;:!?\n\v\f\r"
_BASE = np.uint64(0xA24BAED4963EE407)


def _key(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Name of the phrase that starts with the phrase ``head`` and ends with the phrase ``tail``, one word later."""
    return mix(head * _BASE + tail) | np.uint64(1)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


_RELATION = "slice long, places array<int>, keys array<long>"
"""``keys`` are the phrases of a slice, sorted; ``places`` has the index of the one that starts at each word position, or -1."""

_WORDS = f"{_RELATION}, counts array<long>, words string, languages array<int>, sizes array<struct<lang: string, n: long>>"


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What starts at each word position, with a 0 between pieces of text, and the words in the order of their keys."""
    number = TaskContext.get().partitionId() << 32
    ends = np.zeros(256, bool)
    ends[list(PIECE_ENDS)] = True
    for batch in slices(batches):
        words = find_words(batch.column("text"), b" \t" + PIECE_ENDS, fold_case=True)
        if not len(words.hash):
            continue
        languages = batch.column("lang").dictionary_encode()
        names = languages.dictionary.to_pylist()
        salt = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
        text = words.text_of()
        language = languages.indices.to_numpy()[text]
        key = _key(words.hash, salt[language])
        piece = np.concatenate([[0], np.cumsum(ends[words.data], dtype=np.int32)])[words.start]
        new = np.flatnonzero((piece[1:] != piece[:-1]) | (text[1:] != text[:-1])) + 1
        start, stops = 0, np.append(new, len(key))
        while start < len(key):
            stop = int(stops[min(np.searchsorted(stops, start + SLICE_WORDS), len(stops) - 1)])
            found, first, place, count = np.unique(key[start:stop], return_index=True, return_inverse=True, return_counts=True)
            first += start
            gaps = new[(new > start) & (new < stop)] - start
            columns = {
                "slice": pa.array([number]),
                "places": _nested(pa.array(np.insert(place, gaps, -1), pa.int32())),
                "keys": _nested(_longs(found)),
                "counts": _nested(pa.array(count, pa.int64())),
                "words": pa.array([b"\n".join(words.data[a:b].tobytes() for a, b in zip(words.start[first], words.stop[first], strict=True)).lower().decode()]),
                "languages": _nested(pa.array(language[first], pa.int32())),
                "sizes": _nested(pa.StructArray.from_arrays([pa.array(names), pa.array(np.bincount(language[start:stop], minlength=len(names)), pa.int64())], ["lang", "n"])),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            start, number = stop, number + 1


def _nested(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Slice, phrase at each position (or 0) and, if there is such a column, the listed phrases of each row."""
    for batch in batches:
        listed = batch.column("listed") if "listed" in batch.schema.names else [None] * batch.num_rows
        for number, places, keys, wanted in zip(batch.column("slice").to_pylist(), batch.column("places"), batch.column("keys"), listed, strict=True):
            known = np.append(keys.values.to_numpy().view(np.uint64), np.uint64(0))
            yield number, known[places.values.to_numpy()], wanted and wanted.values.to_numpy().view(np.uint64)


def _longer(keys: np.ndarray) -> np.ndarray:
    """Join occurrences at adjacent positions: the phrase one word longer that starts at each, or 0."""
    after = np.append(keys[1:], np.uint64(0))
    return np.where((keys != 0) & (after != 0), _key(keys, after), np.uint64(0))


def _among(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    listed = np.sort(listed)
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longer phrases of each slice, each once with its count."""
    for number, keys, _ in _rows(batches):
        longer = _longer(keys)
        found, count = np.unique(longer[longer != 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number)), _longs(found), pa.array(count, pa.int64())], ["slice", "key", "n"])


def _keep(extend: bool):
    """Leave only occurrences of listed phrases in the relation; with ``extend``, of phrases one word longer than before."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, keys, listed in _rows(batches):
            keys, listed = _longer(keys) if extend else keys, np.sort(listed)
            places = np.where(_among(keys, listed), np.searchsorted(listed, keys), -1)
            yield pa.RecordBatch.from_arrays([pa.array([number]), _nested(pa.array(places, pa.int32())), _nested(_longs(listed))], ["slice", "places", "keys"])

    return keep


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each listed phrase, those that it starts and ends with."""
    for _, keys, listed in _rows(batches):
        longer = _longer(keys)
        found, first = np.unique(longer, return_index=True)
        first = first[_among(found, listed)]
        yield pa.RecordBatch.from_arrays([_longs(longer[first]), _longs(keys[first]), _longs(keys[first + 1])], ["key", "head", "tail"])


def _spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and letters of each listed word."""
    for batch in batches:
        for keys, words, language, sizes, listed in zip(*(batch.column(c) for c in ("keys", "words", "languages", "sizes", "listed")), strict=True):
            at = np.flatnonzero(_among(keys.values.to_numpy().view(np.uint64), listed.values.to_numpy().view(np.uint64)))
            spelled, place = words.as_py().split("\n"), pa.array(at)
            yield pa.RecordBatch.from_arrays([keys.values.take(place), sizes.values.field("lang").take(language.values.take(place)), pa.array([spelled[i] for i in at], pa.string())], ["key", "lang", "word"])


def _round(phrases: DataFrame, number: int, rounds: int) -> DataFrame:
    """The phrases that one round deals with; each belongs to exactly one. (Keys are odd, so their last bit is left out.)"""
    return phrases if rounds == 1 else phrases.where(F.pmod(F.shiftright("key", 1), F.lit(rounds)) == number)


def _frequent(groups: DataFrame, least: int, rounds: int = 1, batch_rows: int | None = None) -> DataFrame:
    """Phrases that occur ``least`` times in all, and the first slice that has them."""
    found = []
    for number in range(rounds):
        counts = _round(groups, number, rounds).groupBy("key").agg(F.sum("n").alias("a"), F.min("slice").alias("first"))
        found.append(written(counts.where(F.col("a") >= least), "phrase-counts", batch_rows))
    return reduce(DataFrame.unionByName, found)


def _owned(frequent: DataFrame) -> DataFrame:
    return frequent.groupBy(F.col("first").alias("slice")).agg(F.collect_list("key").alias("listed"))


def _reduced(relation: DataFrame, groups: DataFrame, frequent: DataFrame, extend: bool, rounds: int = 1) -> DataFrame:
    """Semi-join the relation with the frequent phrases.

    Their number grows with the corpus, so they meet the phrases of each slice
    by an exchange and return as one list for each slice.  With ``extend``,
    ``groups`` is a written table that nothing else reads; it is removed before
    the relation is exchanged.
    """
    lists = []
    for number in range(rounds):
        known = _round(frequent.select("key"), number, rounds).hint("shuffle_hash")
        own = _round(groups.select("slice", "key"), number, rounds).join(known, "key", "left_semi")
        lists.append(written(own.groupBy("slice").agg(F.collect_list("key").alias("listed")), "phrase-lists", None if extend else SLICES_AT_ONCE))
    if extend:
        discard(groups)
    listed = reduce(DataFrame.unionByName, lists).groupBy("slice").agg(F.flatten(F.collect_list("listed")).alias("listed")) if rounds > 1 else lists[0]
    left = written(relation.select("slice", "places", "keys").join(listed, "slice").mapInArrow(_keep(extend), _RELATION), "phrase-occurrences", SLICES_AT_ONCE)
    for part in lists:
        discard(part)
    return left


def _weakest_cut(length: int) -> Column:
    """The cut with the lowest score; of equal ones that after the fewest words.

    ``heads`` has the counts of the phrase's first words, one word more each
    time, ``tails`` those of its last words.  The products are exact decimals.
    """
    exact = "CAST({} AS DECIMAL(38, 0))".format
    cuts = []
    for k in range(1, length):
        before, after = f"heads[{k - 1}]", f"tails[{length - k - 1}]"
        score = f"{exact(1000000)} * {exact('a')} * {exact('a')} div ({exact(before)} * {exact(after)})"
        cuts.append(F.struct(F.expr(score).cast("long").alias("score"), F.lit(k).alias("k"), F.expr(before).alias("l"), F.expr(after).alias("r")))
    return F.array_min(F.array(*cuts))


def find_collocations(
    documents: DataFrame,
    least: int = LEAST_COUNT,
    longest: int = LONGEST_PHRASE,
    most: int = MOST_PHRASES,
    covered: int = COVERED_PERCENT,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language.

    Words are runs without blanks, tabs, line ends and ``.,;:!?``; the case of
    A-Z does not matter, and a phrase never crosses a line end or one of these
    marks.  A phrase must occur ``least`` times.  Its score compares how often
    it occurs (``a``) with how often its parts do (``l``, ``r``), at the cut
    where that is lowest: a million times ``a * a / (l * r)``, rounded down.
    A phrase is left out if a longer one around it occurs in at least
    ``covered`` percent of its places.  ``n`` counts all words of the language.

    Null and empty texts have no words; a null language is ``und``.  Repeated
    rows count each.  Equal scores are ordered by ``a``, then by the phrase, so
    ties have one result.  Other columns are ignored, and an empty table gives
    no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    relation = written(texts.mapInArrow(_occurrences, _WORDS), "phrase-words")
    totals = written(relation.select(F.inline("sizes")).groupBy("lang").agg(F.sum("n").alias("n")), "phrase-totals", SLICES_AT_ONCE)
    groups = relation.select("slice", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("counts").alias("n"))))
    frequent = _frequent(groups, least, batch_rows=SLICES_AT_ONCE)
    known = relation.select("slice", "keys", "words", "languages", "sizes").join(_owned(frequent), "slice")
    spelled = known.mapInArrow(_spelling, "key long, lang string, word string").join(frequent, "key")
    phrases = written(spelled.select("lang", "key", "a", F.array("word").alias("words"), F.array("a").alias("heads"), F.array("a").alias("tails")), "phrases", SLICES_AT_ONCE)
    kept: list[DataFrame] = []
    for length in range(2, longest + 1):
        before, relation = relation, _reduced(relation, groups, frequent, extend=length > 2, rounds=ROUNDS if length > 2 else 1)
        discard(before)
        groups = written(relation.mapInArrow(_count, "slice long, key long, n long"), "phrase-groups", SLICES_AT_ONCE)
        frequent = _frequent(groups, least, ROUNDS)
        own = relation.join(_owned(frequent), "slice").mapInArrow(_parts, "key long, head long, tail long").join(frequent.select("key", "a"), "key")
        heads = phrases.select(F.col("key").alias("head"), "lang", F.col("words").alias("before"), F.col("heads").alias("head_counts"))
        tails = phrases.select(F.col("key").alias("tail"), F.element_at("words", -1).alias("last"), F.col("tails").alias("tail_counts"))
        longer = own.join(heads, "head").join(tails, "tail").select(
            "lang", "key", "a", "head", "tail",
            F.concat("before", F.array("last")).alias("words"),
            F.concat("head_counts", F.array("a")).alias("heads"),
            F.concat("tail_counts", F.array("a")).alias("tails"),
        )
        phrases = written(longer, "phrases", SLICES_AT_ONCE)
        if length > 2:
            around = phrases.select(F.explode(F.array("head", "tail")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("around"))
            shorter = kept.pop().join(around, "key", "left")
            kept.append(shorter.where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True))).drop("around"))
        kept.append(phrases.withColumn("cut", _weakest_cut(length)).select("lang", "key", "a", "words", "cut"))
    found = reduce(DataFrame.unionByName, kept).select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
