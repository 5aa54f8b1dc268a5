"""Counts of a forest's nodes against sums row by row, on random rows made up for the test."""

from __future__ import annotations

import numpy as np

from barsmith.operators import forests, pooled_forest


def test_counts_equal_sums_by_row():
    rng = np.random.default_rng(3)
    bins, label, ids = rng.integers(0, forests.BINS, (3, 500)).astype(np.uint8), rng.integers(-99, 99, 500).astype(float), rng.integers(0, 1 << 60, 500)
    splits = [np.array([[5]]), np.array([[forests.BINS + 9, 2 * forests.BINS + 20]])]
    want, drawn = np.zeros((2, 3, 4, forests.BINS)), forests._drawn(ids, 0, 1)
    for row in range(500):
        right = int(bins[0, row] > 5)
        node = 2 * right + int(bins[2, row] > 20 if right else bins[1, row] > 9)
        for feature in range(3):
            want[:, feature, node, bins[feature, row]] += drawn[row] * np.array([1, label[row]])
    pairs = forests.feature_pairs(bins)
    assert pairs.itemsize == 2
    assert (forests.count_tree(bins, pairs, label, ids, 0, 1, splits) == want).all()
    fewer = np.array([1, 0])
    assert (forests.count_tree(bins, pairs, label, ids, 0, 1, splits, fewer) == want[:, :, [1, 2]]).all()


def test_rows_are_packed_in_large_blocks(spark):
    rows = spark.range(0, 25_000, 1, 1).selectExpr("CAST(id AS double) AS x", "1D AS label", "id AS row_hash")
    blocks = pooled_forest._packed(rows, ["x"], [[100.0]], 1.0).collect()
    assert [len(block.bins) for block in blocks] == [25_000]


def test_blocks_of_one_partition_reach_every_task(spark):
    rows = spark.range(0, 40_000, 1, 1).selectExpr("CAST(id AS double) AS x", "1D AS label", "id AS row_hash")
    tasks = 2 * spark.sparkContext.defaultParallelism
    blocks = pooled_forest._spread(rows, 40_000, ["x"], [[100.0]], 1.0).selectExpr("spark_partition_id() AS task", "length(bins) AS size").collect()
    assert len({block.task for block in blocks}) == tasks and sum(block["size"] for block in blocks) == 40_000
