"""Stored tables: create if absent, append without rewriting, newest snapshot wins.

The rows are made up for the test.
"""

from __future__ import annotations

import tempfile

from barsmith.sources import tables


def test_create_append_and_snapshots(spark):
    base = tempfile.mkdtemp(prefix="barsmith-tables-")
    schema = "ticker string, value long"
    tables.create_if_absent(spark, f"{base}/raw", schema)
    tables.append(spark.createDataFrame([("AAA", 1)], schema), f"{base}/raw")
    tables.create_if_absent(spark, f"{base}/raw", schema)
    tables.append(spark.createDataFrame([("BBB", 2)], schema), f"{base}/raw")
    assert sorted(r.value for r in spark.read.parquet(f"{base}/raw").collect()) == [1, 2]

    first = tables.write_snapshot(spark.createDataFrame([("AAA", 1)], schema), f"{base}/clean")
    tables.write_snapshot(spark.createDataFrame([("AAA", 5), ("BBB", 6)], schema), f"{base}/clean")
    newest = tables.read_snapshot(spark, f"{base}/clean")
    assert sorted(r.value for r in newest.collect()) == [5, 6]
    assert [r.value for r in first.collect()] == [1]
