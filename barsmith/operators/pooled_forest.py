"""A random forest over all rows of a table, as a stage of an ML pipeline.

It counts and splits like the forests of single series.  Every pass over the
rows counts one level of all trees, and only in the child with fewer rows of
each split; its sibling has what is left of the parent.  The driver holds the
counts of one level, whose size depends on the trees and not on the rows.

Bins are cut at quantiles of up to about ``SAMPLE_ROWS`` rows, drawn by a hash
of the row.  All rows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.forests import BINS, best_splits, binned, both_children, count_tree, feature_pairs, label_steps, predicted, quantile_cuts

SAMPLE_ROWS = 50_000

BLOCK_ROWS = 1 << 16
"""Rows are counted in blocks of about this many; small blocks spend their time on the cells of the counts."""

_TASK_BLOCKS = 16
"""Blocks that one task counts; what it holds does not grow with the table."""


class _Forest(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "name of the prediction", TypeConverters.toString)


def _packed(rows: DataFrame, features: Sequence[str], cuts: list[list[float]], scale: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block of rows: a byte for the bin of each feature, the labels in steps, and the hashes."""

    def block(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        parts = [np.concatenate(part, -1) for part in zip(*held, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "steps", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in (batch.slice(start, block_rows) for batch in batches for start in range(0, batch.num_rows, block_rows)):
            *values, label, ids = (np.asarray(part.column(c)) for c in (*features, "label", "row_hash"))
            held.append((binned(values, cuts), label_steps(label, scale), ids))
            size += part.num_rows
            if size >= block_rows:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    return rows.mapInArrow(pack, "bins binary, steps binary, ids binary")


def _spread(rows: DataFrame, size: int, features: Sequence[str], cuts: list[list[float]], scale: float) -> DataFrame:
    """Blocks of ``size`` rows dealt evenly to all cores.

    A stored table may be read in few partitions, or in some that hold none of
    the rows.  Blocks are dealt rather than rows, as they are several times smaller.
    """
    tasks = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-size // (_TASK_BLOCKS * BLOCK_ROWS)))
    return _packed(rows, features, cuts, scale, min(BLOCK_ROWS, -(-size // tasks))).repartition(tasks)


def _level_counts(blocks: DataFrame, features: int, trees: int, seed: int, splits: list[np.ndarray], fewer: np.ndarray | None) -> list[np.ndarray]:
    """Counts of every tree, added up over all blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for bins, steps, ids in zip(*(batch.column(c) for c in ("bins", "steps", "ids"))):
                bins, steps, ids = (np.frombuffer(part.as_buffer(), kind) for part, kind in ((bins, np.uint8), (steps, float), (ids, np.int64)))
                bins = bins.reshape(features, -1)
                pairs = feature_pairs(bins)
                found = [count_tree(bins, pairs, steps, ids, tree, seed, splits, None if fewer is None else fewer[tree]) for tree in range(trees)]
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), pa.array([t.tobytes() for t in total], pa.binary())], ["tree", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer()) for counts in rows.column("counts"))
        return pa.table([rows.column("tree").slice(0, 1), pa.array([total.tobytes()], pa.binary())], ["tree", "counts"])

    schema = "tree int, counts binary"
    found = {row.tree: row.counts for row in blocks.mapInArrow(count, schema).groupBy("tree").applyInArrow(add, schema).collect()}
    return [np.frombuffer(found[tree]).reshape(2, features, -1, BINS) for tree in range(trees)]


class ForestRegressor(Estimator, _Forest):
    """Fits on ``label``; every column of a row takes part in the hash that draws it."""

    numTrees = Param(Params._dummy(), "numTrees", "trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the draws", TypeConverters.toInt)

    def __init__(self, inputCols: Sequence[str], predictionCol: str = "pred", numTrees: int = 100, maxDepth: int = 5, seed: int = 42):
        super().__init__()
        self._set(inputCols=list(inputCols), predictionCol=predictionCol, numTrees=numTrees, maxDepth=maxDepth, seed=seed)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        features, trees, seed = (self.getOrDefault(p) for p in (self.inputCols, self.numTrees, self.seed))
        rows = dataset.select(*[F.col(c).cast("double").alias(c) for c in features], F.col("label").cast("double").alias("label"), F.xxhash64(*dataset.columns).alias("row_hash"))
        size, scale = rows.agg(F.count("*"), F.max(F.abs("label"))).first()
        if not size:
            raise ValueError("no rows to fit on")
        drawn = F.pmod(F.xxhash64("row_hash"), F.lit(1 << 20)) < max(1, (SAMPLE_ROWS << 20) // size)
        sample = rows.where(drawn).select(*features).toArrow()
        cuts = [quantile_cuts(np.asarray(sample.column(c))) for c in features]
        blocks = _spread(rows, size, features, cuts, scale).persist(StorageLevel.MEMORY_AND_DISK)
        splits, totals, fewer, importance = [], None, None, np.zeros((trees, len(features)))
        try:
            for _ in range(self.getOrDefault(self.maxDepth)):
                counted = _level_counts(blocks, len(features), trees, seed, splits, fewer)
                totals = counted if fewer is None else [both_children(*each) for each in zip(totals, counted, fewer)]
                split, leaves, fall, fewer = (np.stack(part) for part in zip(*map(best_splits, totals)))
                splits.append(split)
                for own, chosen, gained in zip(importance, split, fall):
                    np.add.at(own, chosen // BINS, np.maximum(gained, 0))
        finally:
            blocks.unpersist()
        whole = importance.sum(1, keepdims=True)
        importance = np.divide(importance, whole, out=np.zeros_like(importance), where=whole > 0).sum(0)
        forest = {"cuts": cuts, "scale": scale, "splits": [s.tolist() for s in splits], "leaves": leaves.tolist(), "importance": (importance / (importance.sum() or 1.0)).tolist()}
        return ForestModel()._set(inputCols=features, predictionCol=self.getOrDefault(self.predictionCol), forest=forest)


class ForestModel(Model, _Forest, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest; its trees are saved with its other parameters."""

    forest = Param(Params._dummy(), "forest", "cuts of the bins, splits by level and values of the leaves")

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the fall of the squared error, averaged over the trees."""
        return Vectors.dense(self.getOrDefault(self.forest)["importance"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, forest = self.getOrDefault(self.inputCols), self.getOrDefault(self.forest)
        cuts, scale, splits, leaves = forest["cuts"], forest["scale"], [np.array(s) for s in forest["splits"]], np.array(forest["leaves"])

        def predict(*columns):
            if any(column.null_count for column in columns):
                raise ValueError("a feature is missing")
            return pa.array(predicted(binned([np.asarray(column) for column in columns], cuts), splits, leaves, scale), pa.float64())

        udf = F.arrow_udf(predict, "double", F.ArrowUDFType.SCALAR)
        return dataset.withColumn(self.getOrDefault(self.predictionCol), udf(*[F.col(c).cast("double") for c in features]))
