"""The nightly job leaves the same store however often it runs, also after a run that was cut off."""

from __future__ import annotations

import tempfile

import pytest

from barsmith.plans import nightly
from barsmith.plans.common import table
from barsmith.plans.ingest import run_backfill_daily
from barsmith.sources.tables import append_load


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_second_run_changes_nothing(spark, data_dir):
    root, store = f"{data_dir}/odd", tempfile.mkdtemp(prefix="barsmith-store-")
    first = _rows(nightly.run_load_and_refresh(spark, root, store=store))
    counts = [table(spark, root, name, store).count() for name in ("daily_bars", "intraday_bars")]
    assert counts[0] > table(spark, root, "daily_bars").count() and counts[1] > table(spark, root, "intraday_bars").count()
    assert _rows(nightly.run_load_and_refresh(spark, root, store=store)) == first and first
    assert [table(spark, root, name, store).count() for name in ("daily_bars", "intraday_bars")] == counts
    stages = spark.read.parquet(f"{store}/stage_log")
    assert stages.groupBy("stage").count().where("count = 2").count() == 3


def test_a_run_stopped_between_steps_is_repeated(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    whole = _rows(nightly.run_load_and_refresh(spark, root))
    store = tempfile.mkdtemp(prefix="barsmith-store-")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, "run_ingest_intraday", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.run_load_and_refresh(spark, root, store=store)
    monkeypatch.undo()
    assert _rows(nightly.run_load_and_refresh(spark, root, store=store)) == whole


def test_a_load_without_its_record_does_not_count(spark, data_dir):
    """Rows of a load that was cut off before it was recorded are loaded again."""
    root, store = f"{data_dir}/odd", tempfile.mkdtemp(prefix="barsmith-store-")
    daily = table(spark, root, "daily_bars")
    load_id = append_load(daily.limit(5), f"{store}/daily_bars_added")
    assert table(spark, root, "daily_bars", store).count() == daily.count() + 5
    spark._jvm.java.io.File(f"{store}/daily_bars_added/_committed/{load_id}").renameTo(spark._jvm.java.io.File(f"{store}/daily_bars_added/_cut_off"))
    assert table(spark, root, "daily_bars", store).count() == daily.count()
    assert run_backfill_daily(spark, root, store=store).count() == run_backfill_daily(spark, root).count() > 0
