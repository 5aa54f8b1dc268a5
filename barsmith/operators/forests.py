"""Random forests on whole tables: the counting and splitting that every forest here shares, and a forest for each series.

A tree grows level by level.  Counting finds how many rows and how much label
each bin of each feature holds in every node; each node then takes its best
split.  A row's weight in a tree comes from a hash of the row, and labels are
summed as whole numbers, so a forest depends on its own rows alone and not on
how they are spread over tasks.

A series that fits in a task is grown there at once, which exchanges its rows a
single time.  Rows of a longer series travel in blocks, are counted by many
tasks, and only the counts are added up.  Which way a series goes depends on its
own length.  (Bins of a longer series follow approximate quantiles.)
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.schemas import FEATURES

BINS = 32
_LABEL_STEPS = 1 << 26
"""Labels are rounded to this many steps of the series' largest one; sums of a hundred million rows stay exact."""

WHOLE_ROWS = 1 << 16
"""Rows of the longest series that one task grows alone."""

_FEW_NODES = 16

_POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), np.arange(1 << 16) / (1 << 16)).astype(np.uint8)
_LEVEL = "array<struct<tree: int, split: array<int>, value: array<double>>>"


def quantile_cuts(values: np.ndarray) -> list[float]:
    """Cuts between the bins of a feature, at values that occur."""
    return np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="inverted_cdf")).tolist()


def binned(values: Sequence[np.ndarray], cuts: Sequence[Sequence[float]]) -> np.ndarray:
    """Bin of each feature (first axis) and row."""
    return np.stack([np.searchsorted(np.asarray(cut, float), column).astype(np.uint8) for column, cut in zip(values, cuts, strict=True)])


def label_steps(label: np.ndarray, scale: float) -> np.ndarray:
    return np.rint(label / (scale or 1.0) * _LABEL_STEPS)


def _drawn(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row: Poisson numbers from a hash of tree and row."""
    mixed = ids.view(np.uint64) + np.uint64(((tree + 1) * 0x9E3779B97F4A7C15 + seed) % (1 << 64))
    high = np.empty_like(mixed)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed ^= np.right_shift(mixed, np.uint64(30), out=high)
        mixed *= np.uint64(factor)
    mixed >>= np.uint64(48)
    return _POISSON.take(mixed.view(np.int64), mode="clip")


def _node(bins: np.ndarray, splits: Sequence[np.ndarray], tree: int) -> np.ndarray:
    """Where rows end in a tree, counted from the left of the deepest level.

    In levels of few nodes, comparing whole columns node by node is faster than
    looking up the split of each row.
    """
    at = np.zeros(bins.shape[1], np.min_scalar_type((1 << len(splits)) - 1))
    for level in splits:
        feature, last = np.divmod(level[tree], BINS)
        if len(feature) > _FEW_NODES:
            right = bins[feature[at], np.arange(len(at))] > last[at]
        else:
            right = np.zeros(len(at), bool)
            for node, (column, cut) in enumerate(zip(feature.tolist(), last.tolist())):
                right |= (at == node) & (bins[column] > cut)
        at = 2 * at + right
    return at


def _tally(bins: np.ndarray, weights: np.ndarray, at: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of both ``weights`` (rows, label) by feature, node and bin."""
    features = len(bins)
    place = (bins + at * BINS + np.arange(features)[:, None] * (nodes * BINS)).ravel()
    return np.stack([np.bincount(place, np.tile(w, features), features * nodes * BINS) for w in weights]).reshape(2, features, nodes, BINS)


def feature_pairs(bins: np.ndarray) -> np.ndarray:
    """Bins of every two neighbouring features as one number, so that a row is added up once for both."""
    if len(bins) % 2:
        bins = np.concatenate([bins, np.zeros_like(bins[:1])])
    return bins[::2].astype(np.int16) * np.int16(BINS) + bins[1::2]


def count_tree(bins: np.ndarray, pairs: np.ndarray, label: np.ndarray, ids: np.ndarray, tree: int, seed: int, splits: Sequence[np.ndarray] = (), fewer: np.ndarray | None = None) -> np.ndarray:
    """Rows and label in the deepest nodes of a tree; with ``fewer``, only in that child of each of their parents.

    ``pairs`` are the ``feature_pairs`` of ``bins``.  No index here is out of
    range; "clip" only spares numpy the copy that it makes to check them.
    """
    drawn, nodes = _drawn(ids, tree, seed), 1 << len(splits)
    if splits:
        at, counted = _node(bins, splits, tree), drawn > 0
        if fewer is not None:
            chosen = np.zeros(nodes, bool)
            chosen[2 * np.arange(nodes >> 1) + fewer] = True
            counted &= chosen.take(at, mode="clip")
            nodes >>= 1
        rows = np.flatnonzero(counted)
        at, drawn, label = (column.take(rows, mode="clip") for column in (at, drawn, label))
        at = (at if fewer is None else at >> 1) * np.int64(BINS * BINS)
        pairs = (pair.take(rows, mode="clip") + at for pair in pairs)
    weight, total = drawn.astype(float), []
    weights = weight, weight * label
    for pair in pairs:
        pair = pair.astype(np.int64, copy=False)
        both = np.stack([np.bincount(pair, w, nodes * BINS * BINS) for w in weights]).reshape(2, nodes, BINS, BINS)
        total += [both.sum(3), both.sum(2)]
    return np.stack(total[: len(bins)], 1)


def both_children(parents: np.ndarray, counted: np.ndarray, fewer: np.ndarray) -> np.ndarray:
    """Counts of all children of a tree's nodes, from those of the parents and of the child with fewer rows."""
    other, right = parents - counted, fewer.astype(bool)[:, None]
    return np.stack([np.where(right, other, counted), np.where(right, counted, other)], 3).reshape(*parents.shape[:2], -1, BINS)


def best_splits(total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split each node of a tree where the squared error falls most.

    Returns the splits, the mean labels of both sides, the falls, and which side
    has fewer rows.  A node that no split improves sends all its rows to the left.
    """
    left = total.cumsum(-1)
    every = left[..., -1:]
    right = every - left
    parted = (left[0] > 0) & (right[0] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - every[1] ** 2 / every[0]
    gain = np.where(parted, gain, 0).swapaxes(0, 1).reshape(total.shape[2], -1)
    node, best = np.arange(len(gain)), gain.argmax(1)
    fall = gain[node, best]
    split = np.where(fall > 0, best, BINS - 1)
    rows, label = (np.stack([side[kind, split // BINS, node, split % BINS] for side in (left, right)], 1) for kind in (0, 1))
    value = np.divide(label, rows, out=np.zeros(rows.shape), where=rows > 0).ravel() / _LABEL_STEPS
    return split, value, fall, (rows[:, 1] < rows[:, 0]).astype(np.int64)


def _grow_here(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, depth: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Splits by level and values of the leaves of a tree whose drawn rows are all here."""
    weights, at, row, splits = np.stack([weight, weight * label]), np.zeros(len(label), np.int64), np.arange(len(label)), []
    total = _tally(bins, weights, at, 1)
    for level in range(depth):
        split, value, _, fewer = best_splits(total)
        splits.append(split)
        if level < depth - 1:
            feature, last = np.divmod(split, BINS)
            right = bins[feature[at], row] > last[at]
            counted = right == fewer[at]
            total = both_children(total, _tally(bins[:, counted], weights[:, counted], at[counted], len(split)), fewer)
            at = 2 * at + right
    return splits, value


def predicted(bins: np.ndarray, splits: Sequence[np.ndarray], leaves: np.ndarray, scale: float) -> np.ndarray:
    """Mean over the trees of the leaf that each row reaches."""
    return sum(own[_node(bins, splits, tree)] for tree, own in enumerate(leaves)) / len(leaves) * (scale or 1.0)


def _fields(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in by]


def _blocks(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of one series packed into one row, at most an Arrow batch of them at once."""
    others = [f for f in rows.schema.fields if f.name not in by]
    schema = T.StructType([*_fields(rows, by), T.StructField("rows", T.ArrayType(T.StructType(others)))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for name in by:
                code = batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
                new[1:] |= code[1:] != code[:-1]
            new[0] = True
            starts = np.flatnonzero(new)
            values = pa.StructArray.from_arrays([batch.column(f.name) for f in others], [f.name for f in others])
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(starts)) for c in by], lists], [*by, "rows"])

    order = [*by, "date", "seq"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def _columns(rows: pa.StructArray | pa.Table, names: Sequence[str]) -> list[np.ndarray]:
    column = rows.field if isinstance(rows, pa.StructArray) else rows.column
    return [np.asarray(column(name)) for name in names]


def _splits(levels: list) -> list[np.ndarray]:
    return [np.array([tree["split"] for tree in level]) for level in levels]


def _histograms(by: Sequence[str], features: Sequence[str], trees: int, seed: int) -> Callable:
    """Rows and label by tree, node, feature and bin; blocks of one series that follow each other are added up first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            keys = [pa.array([value] * trees, kind) for value, kind in zip(held, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([*keys, pa.array(range(trees), pa.int32()), pa.array([t.tobytes() for t in total], pa.binary())], [*by, "tree", "counts"])

        held = total = kinds = None
        for batch in batches:
            kinds = [batch.schema.field(c).type for c in by]
            for i in range(batch.num_rows):
                key = [batch.column(c)[i].as_py() for c in by]
                rows, cuts, scale, levels = batch.column("rows")[i].values, *(batch.column(c)[i].as_py() for c in ("cuts", "scale", "levels"))
                if key != held:
                    if held is not None:
                        yield out()
                    held, total = key, [0.0] * trees
                *values, label, ids = _columns(rows, [*features, "label", "row_hash"])
                bins, steps, splits = binned(values, cuts), label_steps(label, scale), _splits(levels)
                pairs = feature_pairs(bins)
                total = [counts + count_tree(bins, pairs, steps, ids, tree, seed, splits) for tree, counts in enumerate(total)]
        if held is not None:
            yield out()

    return count


def _add_and_split(by: Sequence[str], features: int) -> Callable:
    """Add up the counts of one tree and split its nodes."""

    def choose(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for counts in batch.column("counts"):
                total = total + np.frombuffer(counts.as_buffer()).reshape(2, features, -1, BINS)
            kinds = [batch.schema.field(c).type for c in by]
        split, value, *_ = best_splits(total)
        names = [*by, "tree", "split", "value"]
        values = [*[pa.array([k.as_py()], kind) for k, kind in zip(key, kinds)], pa.array([key[-1].as_py()], pa.int32())]
        yield pa.RecordBatch.from_arrays([*values, pa.array([split.tolist()], pa.list_(pa.int32())), pa.array([value.tolist()], pa.list_(pa.float64()))], names)

    return choose


def _grow_whole(by: Sequence[str], features: Sequence[str], trees: int, depth: int, seed: int) -> Callable:
    """The forest of one series whose rows are all here."""

    def grow(rows: pa.Table) -> pa.Table:
        *values, label, ids = _columns(rows, [*features, "label", "row_hash"])
        cuts, scale = [quantile_cuts(column) for column in values], float(np.abs(label).max())
        bins, steps = binned(values, cuts), label_steps(label, scale)
        levels = [[] for _ in range(depth)]
        for tree in range(trees):
            drawn = _drawn(ids, tree, seed)
            splits, leaves = _grow_here(bins[:, drawn > 0], steps[drawn > 0], drawn[drawn > 0].astype(float), depth)
            for level, split in zip(levels, splits):
                level.append({"tree": tree, "split": split.tolist(), "value": leaves.tolist() if level is levels[-1] else []})
        level_type = pa.list_(pa.struct([("tree", pa.int32()), ("split", pa.list_(pa.int32())), ("value", pa.list_(pa.float64()))]))
        grown = [pa.array([cuts], pa.list_(pa.list_(pa.float64()))), pa.array([scale]), pa.array([levels], pa.list_(level_type))]
        return pa.table([*[rows.column(c).slice(0, 1) for c in by], *grown], [*by, "cuts", "scale", "levels"])

    return grow


def fit_forests(
    rows: DataFrame,
    save: Callable[[DataFrame, str], DataFrame],
    by: Sequence[str] = ("horizon", "ticker"),
    features: Sequence[str] = FEATURES,
    trees: int = 100,
    depth: int = 5,
    seed: int = 42,
    whole_rows: int = WHOLE_ROWS,
) -> DataFrame:
    """One forest per series of ``rows`` (``by``, ``date``, ``seq``, the features and ``label``, none of them null).

    ``save`` writes a table under a name and returns it read back.  Series of at
    most ``whole_rows`` rows are grown in one task each.  The result has one row
    per series: ``cuts`` between the bins of each feature, ``scale`` of the
    labels and the ``levels`` of its trees, the last with the ``value`` of the leaves.
    """
    by, features = list(by), list(features)
    rows = rows.select(*by, "date", "seq", *features, "label", F.xxhash64("date", "seq").alias("row_hash"))
    long = save(rows.groupBy(*by).count().where(F.col("count") > whole_rows).select(*by), "forest_long_series")
    grown = T.StructType([*_fields(rows, by), *T.StructType.fromDDL(f"cuts array<array<double>>, scale double, levels array<{_LEVEL}>").fields])
    whole = rows.join(F.broadcast(long), by, "left_anti") if (any_long := not long.isEmpty()) else rows
    forests = whole.select(*by, *features, "label", "row_hash").groupBy(*by).applyInArrow(_grow_whole(by, features, trees, depth, seed), grown)
    if any_long:
        forests = forests.unionByName(_fit_long(rows.join(F.broadcast(long), by, "left_semi"), save, by, features, trees, depth, seed))
    return forests


def _fit_long(rows: DataFrame, save: Callable[[DataFrame, str], DataFrame], by: list[str], features: list[str], trees: int, depth: int, seed: int) -> DataFrame:
    """Forests of series that many tasks count together, one pass over the rows for each level."""
    steps = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    cuts = F.array(*[F.array_sort(F.array_distinct(F.percentile_approx(f, steps, 10000))) for f in features])
    forests = rows.groupBy(*by).agg(cuts.alias("cuts"), F.max(F.abs("label")).alias("scale"))
    forests = save(forests.withColumn("levels", F.array().cast(f"array<{_LEVEL}>")), "forest_bins")
    blocks = save(_blocks(rows, by), "forest_rows")
    keys = T.StructType(_fields(rows, by))
    counted = T.StructType([*keys.fields, T.StructField("tree", T.IntegerType()), T.StructField("counts", T.BinaryType())])
    chosen = T.StructType([*keys.fields, *T.StructType.fromDDL("tree int, split array<int>, value array<double>").fields])
    for level in range(depth):
        counts = blocks.join(forests, by).mapInArrow(_histograms(by, features, trees, seed), counted)
        splits = counts.groupBy(*by, "tree").applyInArrow(_add_and_split(by, len(features)), chosen)
        value = F.col("value") if level == depth - 1 else F.array().cast("array<double>").alias("value")
        found = splits.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("tree", "split", value))).alias("level"))
        forests = save(forests.join(found, by).select(*by, "cuts", "scale", F.concat("levels", F.array("level")).alias("levels")), "forest_levels")
    return forests


def predict_forests(forests: DataFrame, rows: DataFrame, by: Sequence[str] = ("horizon", "ticker"), features: Sequence[str] = FEATURES) -> DataFrame:
    """``rows`` of series that have a forest, with its prediction in ``pred``."""
    by, features = list(by), list(features)
    others = [f for f in rows.schema.fields if f.name not in by]
    schema = T.StructType([*_fields(rows, by), *others, T.StructField("pred", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, cuts, scale, levels = batch.column("rows")[i].values, *(batch.column(c)[i].as_py() for c in ("cuts", "scale", "levels"))
                leaves = np.array([t["value"] for t in levels[-1]])
                pred = predicted(binned(_columns(found, features), cuts), _splits(levels), leaves, scale)
                keys = [pa.array([batch.column(c)[i].as_py()] * len(found), batch.schema.field(c).type) for c in by]
                yield pa.RecordBatch.from_arrays([*keys, *found.flatten(), pa.array(pred)], schema.names)

    return _blocks(rows, by).join(forests, by).mapInArrow(predict, schema)
