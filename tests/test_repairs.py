"""Repaired tables differ from the stored ones in the reported values only."""

from __future__ import annotations

import tempfile

from barsmith.plans import nightly, repairs
from barsmith.plans.common import table


def test_repair_changes_reported_rows_once(spark, data_dir):
    root, store = f"{data_dir}/odd", tempfile.mkdtemp(prefix="barsmith-store-")
    nightly.run_backfill_daily(spark, root, store=store)
    nightly.run_ingest_intraday(spark, root, store=store)
    before = {name: table(spark, root, name, store).collect() for name in ("daily_bars", "intraday_bars")}
    fixes = repairs.run_repair_partial_bars(spark, root, store=store).collect()
    for name, rows in before.items():
        after = table(spark, root, name, store).collect()
        changed = set(map(repr, after)) - set(map(repr, rows))
        assert len(after) == len(rows)
        assert len(changed) == sum(f.bars == name.removesuffix("_bars") for f in fixes) > 0
    assert repairs.run_repair_partial_bars(spark, root, store=store).count() == 0
