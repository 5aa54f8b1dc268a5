"""The feature refresh records one row per stage and stops at the first failure."""

from __future__ import annotations

import tempfile

from barsmith.operators import cleaning
from barsmith.plans.common import table
from barsmith.plans.refresh import refresh_features


def _run(spark, daily, intraday, **gates):
    run_dir = tempfile.mkdtemp(prefix="barsmith-refresh-")
    out = refresh_features(daily, intraday, run_dir, **gates)
    stages = {r.stage: r for r in spark.read.parquet(f"{run_dir}/stage_log").collect()}
    try:
        results = spark.read.parquet(f"{run_dir}/run_results").count()
    except Exception:
        results = 0
    return out, stages, results


def test_successful_refresh_records_rows_produced(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    daily, intraday = table(spark, root, "daily_bars"), table(spark, root, "intraday_bars")
    out, stages, results = _run(spark, daily, intraday, min_clean_rows=1, min_feature_rows=1)
    assert set(stages) == {"data_cleaning", "feature_engineering", "validation"}
    assert all(r.status == "success" for r in stages.values())
    n_clean = cleaning.clean_daily(daily).count()
    assert stages["data_cleaning"].rows_processed == n_clean + cleaning.clean_hourly(intraday).count()
    assert stages["feature_engineering"].rows_processed == out.count() == n_clean
    assert results == 1


def test_first_failed_stage_ends_the_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    daily, intraday = table(spark, root, "daily_bars"), table(spark, root, "intraday_bars")
    out, stages, results = _run(spark, daily, intraday, min_clean_rows=10**9)
    assert list(stages) == ["data_cleaning"] and stages["data_cleaning"].status == "failed"
    assert out.count() == 0 and results == 0
    assert "sma_7" in out.columns
