"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

Two similar sets share several of their first n-grams in any fixed order.
Frequent n-grams come last in the order used here.  The prefix is long enough
for two n-grams in common, and combinations of two are what makes documents
candidates.  Candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.store import discard, written
from barsmith.llm.words import find_words, mix, sequence_hashes, slices

SHINGLE_WORDS = 3
LEAST_PERCENT = 90
LOWEST_PERCENT = 71
FREQUENT_SHARE = 0.001
"""An n-gram is frequent if it occurs as often as in this share of the documents."""

ROUNDS = 4
"""Signatures are exchanged in this many rounds, each for one range of their values, so the disks hold a part of them at a time."""

COMPARE_ROUNDS = 3
"""Groups of candidates are compared in this many rounds, for the same reason."""

COUNTED_AT_ONCE = 1 << 21
_PARTS = [f"signatures_{k}" for k in range(ROUNDS)]

BLOCK_SETS = 1024
"""Larger groups of candidates are compared in blocks of about this many sets."""

ROWS_AT_ONCE = 128
"""Sets whose links to all others of a block are worked out at once."""


def _shingles(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Hashes of each text's n-grams; a shorter text is one n-gram, a text without words none."""
    words = find_words(column, fold_case=True)
    grams = sequence_hashes(words.hash, length, seed=length)
    for start, stop in zip(words.first[:-1], words.first[1:], strict=True):
        n = int(stop - start)
        yield grams[start : stop - length + 1] if n >= length else sequence_hashes(words.hash[start:stop], n, seed=n)[: min(n, 1)]


def _frequent(documents: DataFrame, length: int, share: float) -> np.ndarray:
    """Hashes of the frequent n-grams, sorted.

    Each task reports the n-grams that reach half the share in a run of its
    texts.  Their number is bounded by the mean length of a text over the
    share, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        texts = n = 0

        def report() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(2, share / 2 * texts)
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "n"])

        for batch in slices(batches):
            for grams in _shingles(batch.column("text"), length):
                held.append(grams)
                texts, n = texts + 1, n + len(grams)
            if n >= COUNTED_AT_ONCE:
                yield report()
                held, texts, n = [], 0, 0
        if held:
            yield report()

    least = max(3, share * documents.count())
    found = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(found.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def signatures(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set; sets at least ``percent`` similar but not equal share one.

    A single n-gram in common says little about long texts, so a signature is
    a combination of two.  The first n-grams of the set, those that
    ``frequent`` marks last, fall into classes, and any two of one class are
    combined.  The prefix is extended by one n-gram for each class: two similar
    sets then have more n-grams of their prefixes in common than there are
    classes, and so two of some class.  There are as many classes as n-grams
    may differ in the set's size band, which makes the fewest signatures.
    """
    n = len(grams)
    if n < 2:
        return np.zeros(0, np.uint64)
    need = -(-percent * n // 100)
    ordered = np.concatenate([grams[~frequent], grams[frequent]])
    out = []
    for band in {need.bit_length(), (100 * n // percent).bit_length()}:
        classes = max(1, (1 << (band - 1)) * (100 - percent) // 100)
        prefix = ordered[: n - need + classes + 1]
        kind = prefix % np.uint64(classes)
        order = np.lexsort((prefix, kind))
        prefix, kind = prefix[order], kind[order]
        for step in range(1, len(kind)):
            same = kind[step:] == kind[:-step]
            if not same.any():
                break
            out.append(mix(prefix[:-step][same] * np.uint64(2 * band + 1) + mix(prefix[step:][same])))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _profiles(documents: DataFrame, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Size, fingerprint and signatures of every document's set."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        slots = np.zeros(1 << 20, bool)
        slots[often & np.uint64(len(slots) - 1)] = True
        for batch in slices(batches):
            sizes, prints, found = [], [], []
            for grams in _shingles(batch.column("text"), length):
                grams = np.unique(grams)
                maybe = slots[grams & np.uint64(len(slots) - 1)]
                if maybe.any():
                    maybe[maybe] = often[np.minimum(np.searchsorted(often, grams[maybe]), len(often) - 1)] == grams[maybe]
                sizes.append(len(grams))
                prints.append((int(grams.sum(dtype=np.uint64)), int(mix(grams).sum(dtype=np.uint64))))
                found.append(signatures(grams, maybe, percent))
            edges = np.array([(1 << 64) // ROUNDS * k for k in range(1, ROUNDS)], np.uint64)
            cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in found], np.int64).reshape(-1, ROUNDS + 1)
            parts = []
            for k in range(ROUNDS):
                offsets = np.concatenate([[0], np.cumsum(cuts[:, k + 1] - cuts[:, k])]).astype(np.int32)
                values = np.concatenate([s[a:b] for s, a, b in zip(found, cuts[:, k], cuts[:, k + 1], strict=True)])
                parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64))))
            first, second = np.array(prints, np.uint64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(first.view(np.int64)), pa.array(np.ascontiguousarray(second).view(np.int64)), *parts],
                ["id", "n", "p1", "p2", *_PARTS],
            )

    return documents.mapInArrow(profile, "id long, n long, p1 long, p2 long, " + ", ".join(f"{part} array<long>" for part in _PARTS))


def _candidates(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (``hub``, ``rep``) of different sets with a signature in common; the hub is the smallest id that has it."""
    reps = classes.select(F.col("rep").alias("id")).hint("merge")
    found = []
    for part in _PARTS:
        keys = profiles.select("id", part).join(reps, "id", "left_semi").select(F.col("id").alias("rep"), F.explode(part).alias("signature"))
        hubs = keys.groupBy("signature").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last").drop("last")
        hubs = written(hubs, "set-hubs")
        found.append(written(keys.join(hubs.hint("merge"), "signature").select("hub", "rep").distinct(), "set-candidates"))
        discard(hubs)
    candidates = written(reduce(DataFrame.unionByName, found).distinct(), "set-candidates")
    for part in found:
        discard(part)
    return candidates


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of the sets that it is linked with directly or through others."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(np.concatenate(sets), kind="stable")
    grams, owner = np.concatenate(sets)[order], owner[order]
    fresh = np.concatenate([[True], grams[1:] != grams[:-1]])
    number = np.cumsum(fresh) - 1
    several = np.bincount(number)[number] > 1
    owner, number = owner[several], np.cumsum(fresh[several]) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, 2048):
        first, last = np.searchsorted(number, [at, at + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[first:last], number[first:last] - at] = 1
        common += has @ has.T
    link = np.ones((len(sets), len(sets)), bool)
    parts = [slice(at, at + ROWS_AT_ONCE) for at in range(0, len(sets), ROWS_AT_ONCE)]
    for part in parts:
        link[part] = 100 * common[part] >= percent * (size[part, None] + size[None, :] - common[part])
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        least = np.concatenate([np.where(link[part], label[None, :], len(sets)).min(1) for part in parts])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _verify(percent: int):
    """Compare the sets of each group, whose rows follow one another; link each set to the first of its component."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            label = _linked(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            own = np.array(ids, np.int64)
            joined = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[label[joined]])], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "row", "col")), strict=True)
            for key, own, grams in zip(keys, batch.column("id").to_pylist(), batch.column("grams"), strict=True):
                if key != group:
                    yield links()
                    group, ids, sets = key, [], []
                ids.append(own)
                sets.append(grams.values.to_numpy().copy())
        yield links()

    return verify


def _links(texts: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    """Links between the similar sets of each group of candidates."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(grams).view(np.int64) for grams in _shingles(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "grams"])

    # The list of candidates grows with the corpus, so it is never broadcast.
    wanted = texts.join(groups.select(F.col("rep").alias("id")).distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    blocks = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        groups.join(blocks, "hub").withColumn("own", own).withColumn("other", other)
        .select("hub", F.col("rep").alias("id"), F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"))
    )
    compared = placed.join(wanted.mapInArrow(sets, "id long, grams array<long>"), "id").repartition("hub", "row", "col").sortWithinPartitions("hub", "row", "col", "id")
    return compared.select("hub", "row", "col", "id", "grams").mapInArrow(_verify(percent), "a long, b long")


def similar_groups(
    documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, share: float = FREQUENT_SHARE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if the common part of their n-gram sets is at
    least ``percent`` percent of both together; ``component_id`` is the
    smallest id that links lead to.  Words are runs without ASCII white space,
    the case of A-Z does not matter.  A text of fewer than ``length`` words is
    one n-gram.  Null and word-less texts have an empty set and stay alone.
    Equal sets are joined first, and one document stands for them all.  Rows
    that repeat a ``doc_id`` are returned each.

    Raises ``ValueError`` for a ``percent`` below 71: sets that may differ more
    in size have no size band in common, and links would be lost.
    """
    if not LOWEST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LOWEST_PERCENT} to 100, not {percent}")
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    profiles = written(_profiles(texts, length, percent, _frequent(texts, length, share)), "set-profiles")
    alike = ["n", "p1", "p2"]
    classes = written(profiles.where("n > 0").groupBy(*alike).agg(F.min("id").alias("rep")), "set-classes")
    prints = written(profiles.select("id", *alike), "set-prints")
    groups = _candidates(profiles, classes)
    # The signatures are most of what is on disk, and nothing reads them any more.
    discard(profiles)

    part = F.pmod(F.xxhash64("hub"), F.lit(COMPARE_ROUNDS))
    links = [written(_links(texts, groups.where(part == k), length, percent), "set-links") for k in range(COMPARE_ROUNDS)]
    labels = connected_components(reduce(DataFrame.unionByName, links)).withColumnRenamed("node", "rep")
    named = classes.select(*alike, "rep").join(labels, "rep", "left").select(*alike, F.coalesce("component", "rep").alias("component"))
    return prints.join(named, alike, "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
