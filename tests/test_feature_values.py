"""Values of features are counted by tasks of bounded size."""

from __future__ import annotations

from barsmith.operators import monitoring


def test_each_task_counts_a_bounded_number_of_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(monitoring, "VALUE_ROWS", 10)
    train = spark.range(60).selectExpr("'AAA' AS ticker", "CAST(id % 7 AS double) AS x", "1.5D AS y").coalesce(1)
    recent = spark.range(35).selectExpr("'AAA' AS ticker", "CAST(id % 5 AS double) AS x", "2.5D AS y").coalesce(1)
    values = monitoring.feature_values(train, recent, ["x", "y"], 95)
    values.explain()
    assert "RoundRobinPartitioning(10)" in capsys.readouterr().out
    found = {(r.feature, r.value): (r.rows_train, r.rows_recent) for r in values.collect()}
    assert found == {("x", float(v)): (9 if v < 4 else 8, 7 if v < 5 else 0) for v in range(7)} | {("y", 1.5): (60, 0), ("y", 2.5): (0, 35)}
