"""The nightly job on one growing store: load what landed, roll it up, rebuild the features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import merging, quality
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.plans.common import DEFAULT_AS_OF, output_dir, table
from barsmith.plans.ingest import run_backfill_daily, run_ingest_intraday
from barsmith.plans.refresh import run_refresh_features
from barsmith.sources.tables import append_load, write_snapshot


def append_missing_days(spark: SparkSession, root: str, store: str, interval: str = "60m") -> None:
    """Append daily bars rolled up from each ticker's intraday bars after its last daily bar."""
    intraday = table(spark, root, "intraday_bars", store).where(F.col("interval") == interval)
    fresh = merging.bars_after_last_daily(intraday, table(spark, root, "daily_bars", store))
    append_load(ohlcv_rollup(fresh, interval), f"{store}/daily_bars_added")


def run_load_and_refresh(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Load daily and intraday polls, append missing daily bars, check, and rebuild clean and feature tables.

    Each step reads the bars as the steps before left them in ``store``, and a
    step's rows count once all of them are written.  A run that was stopped can
    be repeated, and a second run appends no bars and gives the same features.
    Returns the new feature table without arrival numbers.
    """
    store = output_dir(spark, "load_and_refresh", store)
    run_backfill_daily(spark, root, as_of, store=store)
    run_ingest_intraday(spark, root, as_of, store=store)
    append_missing_days(spark, root, store)
    since = quality.incremental_scope_start(as_of, 1)
    checks = quality.qc_suite(table(spark, root, "intraday_bars", store), table(spark, root, "daily_bars", store), as_of, since)
    write_snapshot(checks, f"{store}/qc_results")
    return run_refresh_features(spark, root, store).drop("seq")
