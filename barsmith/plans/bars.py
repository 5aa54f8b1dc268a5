"""Jobs over stored and landed bars: scans, cleaning, repairs, roll-ups,
merges, profiles and quality checks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import cleaning, merging, quality
from barsmith.operators.latest import latest_bars
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.plans.common import DEFAULT_AS_OF, UTC, output_dir, table
from barsmith.schemas import DAILY_COLUMNS, DAILY_KEY, INTRADAY_COLUMNS
from barsmith.session import new_run_dir
from barsmith.sources import landed
from barsmith.sources.tables import append_and_read, scan_bars, write_snapshot

QC_INCREMENTAL_AS_OF = _dt.datetime(2024, 12, 20, 22, 0, tzinfo=UTC)


def run_scan_bars(spark: SparkSession, root: str, tickers: Iterable[str] | None = None) -> DataFrame:
    """Daily history of the selected tickers (default all) ordered by ticker, date, seq."""
    return scan_bars(table(spark, root, "daily_bars"), tickers).select(*DAILY_COLUMNS)


def run_clean_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean the stored daily bars and write them as the new clean daily table."""
    out = cleaning.clean_daily(table(spark, root, "daily_bars", store)).select(*DAILY_COLUMNS)
    return write_snapshot(out, f"{output_dir(spark, 'clean_daily', store)}/clean_daily")


def run_clean_hourly(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean the stored intraday bars (first row per key) and write the clean intraday table."""
    out = cleaning.clean_hourly(table(spark, root, "intraday_bars", store)).select(*INTRADAY_COLUMNS)
    return write_snapshot(out, f"{output_dir(spark, 'clean_hourly', store)}/clean_intraday")


def run_drop_incomplete_bars(spark: SparkSession, root: str, table_name: str = "daily_bars", store: str | None = None) -> DataFrame:
    """Remove stored bars with any NULL value column; write the repaired table as a new snapshot."""
    bars = table(spark, root, table_name, store)
    cols = DAILY_COLUMNS if table_name == "daily_bars" else INTRADAY_COLUMNS
    out = cleaning.drop_incomplete_bars(bars).select(*cols)
    return write_snapshot(out, f"{output_dir(spark, 'drop_incomplete_bars', store)}/{table_name}")


def run_dedupe_keep_last(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep the last stored row of each daily key; write the repaired table as a new snapshot."""
    out = cleaning.dedupe_keep_last(table(spark, root, "daily_bars", store)).select(*DAILY_COLUMNS)
    return write_snapshot(out, f"{output_dir(spark, 'dedupe_keep_last', store)}/daily_bars")


def run_apply_qc_actions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Repair stored intraday bars (drop incomplete rows, then keep the last per key) as a new snapshot."""
    out = cleaning.apply_qc_actions(table(spark, root, "intraday_bars", store)).select(*INTRADAY_COLUMNS)
    return write_snapshot(out, f"{output_dir(spark, 'apply_qc_actions', store)}/intraday_bars")


def run_normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed intraday polls in the standard bar schema, nothing parsed or dropped."""
    polls = landed.standardize_names(table(spark, root, "bar_polls"))
    out = landed.normalize_columns(polls)
    return out.select("seq", "batch_id", "ticker", "interval", "ts_text", "open", "high", "low", "close", "adj_close", "volume")


def run_coerce_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed intraday polls typed: UTC bar time, NaN as NULL, integer volume."""
    out = landed.coerce_bars(table(spark, root, "bar_polls"))
    return out.select("seq", "batch_id", "ticker", "interval", "ts", "open", "high", "low", "close", "adj_close", "volume")


def run_coerce_daily_polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily polls typed: the written calendar day, NaN as NULL, integer volume."""
    out = landed.coerce_daily_polls(table(spark, root, "daily_polls"))
    return out.select("seq", "batch_id", "ticker", "date", "open", "high", "low", "close", "adj_close", "volume")


def run_ohlcv_rollup(spark: SparkSession, root: str, interval: str = "60m") -> DataFrame:
    """Stored intraday bars of one interval rolled up to daily bars per ticker and UTC day."""
    return ohlcv_rollup(table(spark, root, "intraday_bars"), interval)


def run_bars_after_last_daily(spark: SparkSession, root: str) -> DataFrame:
    """Intraday bars dated after each ticker's last daily bar (all bars without daily rows)."""
    return merging.bars_after_last_daily(table(spark, root, "intraday_bars"), table(spark, root, "daily_bars")).select(
        *INTRADAY_COLUMNS
    )


def run_fill_daily_gaps(spark: SparkSession, root: str, interval: str = "60m", store: str | None = None) -> DataFrame:
    """Roll up intraday bars for every ticker-day missing from the daily table and append them."""
    daily = table(spark, root, "daily_bars", store)
    out = merging.fill_daily_gaps(table(spark, root, "intraday_bars", store), daily, interval)
    return append_and_read(out, f"{output_dir(spark, 'fill_daily_gaps', store)}/daily_bars_added")


def run_insert_if_absent(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the landed daily polls' new keys (first arrival wins); the whole daily table after it."""
    stored = table(spark, root, "daily_bars", store).select(*DAILY_COLUMNS)
    added = merging.new_keys(landed.daily_batch(table(spark, root, "daily_polls")), stored, DAILY_KEY).select(*DAILY_COLUMNS)
    return stored.unionByName(append_and_read(added, f"{output_dir(spark, 'insert_if_absent', store)}/daily_bars_added"))


def run_profile_bars(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the stored intraday bars per ticker."""
    return quality.profile_bars(table(spark, root, "intraday_bars"))


def run_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the stored daily bars per ticker."""
    return quality.profile_daily(table(spark, root, "daily_bars"))


def _named(checks, names):
    return [c for c in checks if c.name in names]


def run_qc_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated bar keys per ticker in the intraday and daily tables."""
    intraday = quality.run_checks(table(spark, root, "intraday_bars"), _named(quality.intraday_checks(DEFAULT_AS_OF), {"hourly_duplicate_keys"}))
    daily = quality.run_checks(table(spark, root, "daily_bars"), _named(quality.daily_checks(), {"daily_duplicate_dates"}))
    return intraday.unionByName(daily)


def run_qc_null_prices(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing an open or close (or time) per ticker in the intraday and daily tables."""
    intraday = quality.run_checks(table(spark, root, "intraday_bars"), _named(quality.intraday_checks(DEFAULT_AS_OF), {"hourly_null_prices"}))
    daily = quality.run_checks(table(spark, root, "daily_bars"), _named(quality.daily_checks(), {"daily_missing_prices"}))
    return intraday.unionByName(daily)


def run_qc_future_timestamps(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Intraday rows stamped more than five minutes after the check time, per ticker."""
    return quality.run_checks(table(spark, root, "intraday_bars"), _named(quality.intraday_checks(as_of), {"hourly_future_timestamps"}))


def _write_checks(spark: SparkSession, results: DataFrame, label: str) -> DataFrame:
    return write_snapshot(results, f"{new_run_dir(spark, label)}/qc_results")


def run_qc_suite(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every quality check over the whole stored tables; results are written."""
    results = quality.qc_suite(table(spark, root, "intraday_bars"), table(spark, root, "daily_bars"), as_of)
    return _write_checks(spark, results, "qc_suite")


def run_qc_incremental(spark: SparkSession, root: str, as_of: _dt.datetime = QC_INCREMENTAL_AS_OF, days_back: int = 1) -> DataFrame:
    """The quality checks over recent days only, as after an incremental load; results are written."""
    since = quality.incremental_scope_start(as_of, days_back)
    results = quality.qc_suite(table(spark, root, "intraday_bars"), table(spark, root, "daily_bars"), as_of, since)
    return _write_checks(spark, results, "qc_incremental")


def run_latest_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Newest ``n`` stored daily bars per ticker, newest first."""
    return latest_bars(table(spark, root, "daily_bars"), n)


def run_latest_intraday_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Newest ``n`` stored intraday bars per ticker and interval, newest first."""
    return latest_bars(table(spark, root, "intraday_bars"), n, ("ticker", "interval"), "ts")
