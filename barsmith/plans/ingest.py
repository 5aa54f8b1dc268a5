"""Idempotent loads of landed vendor polls into the stored bar tables.

Every load is ``parse -> first arrival per key -> anti join stored keys ->
append``.  A stored key is never updated, so rerunning a load on the appended
table adds nothing.  When the load's time range is known the stored side is
narrowed to it before the join, which keeps the anti join from shuffling the
whole history.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import utc_date, utc_midnight
from barsmith.operators import merging, quality
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.plans.common import DEFAULT_AS_OF, UTC, output_dir, table
from barsmith.schemas import DAILY_COLUMNS, DAILY_KEY, INTRADAY_BARS, INTRADAY_COLUMNS, INTRADAY_KEY
from barsmith.sources.landed import daily_batch, intraday_batch
from barsmith.sources.tables import append_and_read, append_load, read_loads, write_snapshot

log = logging.getLogger(__name__)

DAILY_FLOW_AS_OF = _dt.datetime(2024, 12, 31, 23, 0, tzinfo=UTC)


def new_intraday_rows(batch: DataFrame, stored: DataFrame, start=None, end=None) -> DataFrame:
    """Intraday keys of ``batch`` absent from ``stored``, first arrival winning.

    ``start``/``end`` bound the batch's bar times; the stored side is narrowed to
    the same range, which Parquet turns into row-group skipping.
    """
    if start is not None:
        batch = batch.where(F.col("ts") >= F.lit(start))
        stored = stored.where(F.col("ts") >= F.lit(start))
    if end is not None:
        batch = batch.where(F.col("ts") <= F.lit(end))
        stored = stored.where(F.col("ts") <= F.lit(end))
    return merging.new_keys(batch, stored, INTRADAY_KEY)


def daily_deliveries(polls: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
    """Landed daily polls of the last ``365 x years`` days, typed."""
    end = as_of.astimezone(UTC).date()
    return daily_batch(polls).where(F.col("date").between(F.lit(end - _dt.timedelta(days=365 * years)), F.lit(end)))


def intraday_deliveries(polls: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, days_back: int = 600) -> DataFrame:
    """Landed intraday polls of the last ``days_back`` days, typed."""
    return intraday_batch(polls).where(F.col("ts").between(F.lit(as_of - _dt.timedelta(days=days_back)), F.lit(as_of)))


def add_daily(batch: DataFrame, stored: DataFrame, append_path: str, as_of: _dt.datetime, years: int) -> DataFrame:
    """Append the keys of ``daily_deliveries`` that are not yet stored; returns the rows appended."""
    end = as_of.astimezone(UTC).date()
    stored = stored.where(F.col("date").between(F.lit(end - _dt.timedelta(days=365 * years)), F.lit(end)))
    return append_and_read(merging.new_keys(batch, stored, DAILY_KEY).select(*DAILY_COLUMNS), append_path)


def add_intraday(batch: DataFrame, stored: DataFrame, append_path: str, as_of: _dt.datetime, days_back: int) -> DataFrame:
    """Append the keys of ``intraday_deliveries`` that are not yet stored; returns the rows appended."""
    return append_and_read(new_intraday_rows(batch, stored, as_of - _dt.timedelta(days=days_back), as_of), append_path)


def backfill_daily(
    polls: DataFrame,
    stored: DataFrame,
    append_path: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    years: int = 10,
) -> DataFrame:
    """Load ``365 x years`` days of landed daily polls, adding only keys not yet stored.

    Returns the rows appended to ``append_path``.
    """
    return add_daily(daily_deliveries(polls, as_of, years), stored, append_path, as_of, years)


def ingest_intraday(
    polls: DataFrame,
    stored: DataFrame,
    append_path: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    days_back: int = 600,
) -> DataFrame:
    """Load landed intraday polls of the last ``days_back`` days; returns the rows appended."""
    return add_intraday(intraday_deliveries(polls, as_of, days_back), stored, append_path, as_of, days_back)


def chunk_plan(tickers: DataFrame, start: _dt.date, end: _dt.date, chunk_days: int) -> DataFrame:
    """Per ticker the inclusive chunks ``[s, min(s + chunk_days - 1, end)]`` from ``start`` to ``end``."""
    starts = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(chunk_days)} DAYS")))
    plan = tickers.select("ticker", starts.alias("chunk_start"))
    return plan.withColumn("chunk_end", F.least(F.date_add("chunk_start", chunk_days - 1), F.lit(end)))


def backfill_chunked(
    polls: DataFrame,
    stored: DataFrame,
    append_path: str,
    start: _dt.date,
    end: _dt.date,
    chunk_days: int = 365,
) -> DataFrame:
    """Backfill intraday history chunk by chunk; one status row per ticker and chunk.

    The polls are parsed once, then the chunks load in order, each in an append
    of its own.  A bar belongs to the one chunk that holds its UTC day.  Status
    is ``loaded``, ``empty``, or ``failed`` for a chunk whose load raised; the
    error is logged and the next chunk loads.
    """
    tickers = polls.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    batch = intraday_batch(polls).where(utc_date("ts").between(F.lit(start), F.lit(end))).persist(StorageLevel.MEMORY_AND_DISK)
    loads, failed = [], []
    try:
        for first_day in (start + _dt.timedelta(days=n) for n in range(0, (end - start).days + 1, chunk_days)):
            after = min(first_day + _dt.timedelta(days=chunk_days), end + _dt.timedelta(days=1))
            until = utc_midnight(after) - _dt.timedelta(microseconds=1)
            try:
                added = new_intraday_rows(batch, stored, utc_midnight(first_day), until)
                loads.append(append_load(added.select(*INTRADAY_COLUMNS), append_path))
            except Exception:
                log.exception("chunk from %s failed to load", first_day)
                failed.append(first_day)
    finally:
        batch.unpersist()
    written = read_loads(polls.sparkSession, append_path, INTRADAY_BARS, loads)
    chunk_index = F.floor(F.datediff(utc_date("ts"), F.lit(start)) / chunk_days)
    counts = written.groupBy("ticker", F.date_add(F.lit(start), (chunk_index * chunk_days).cast("int")).alias("chunk_start"))
    status = chunk_plan(tickers, start, end, chunk_days).join(counts.agg(F.count(F.lit(1)).alias("rows_added")), ["ticker", "chunk_start"], "left")
    rows_added = F.coalesce("rows_added", F.lit(0).cast("bigint"))
    return status.select(
        "ticker",
        "chunk_start",
        "chunk_end",
        rows_added.alias("rows_added"),
        F.when(F.col("chunk_start").isin(failed), "failed").when(rows_added > 0, "loaded").otherwise("empty").alias("status"),
    )


def daily_flow(
    polls: DataFrame,
    intraday: DataFrame,
    daily: DataFrame,
    run_dir: str,
    as_of: _dt.datetime = DAILY_FLOW_AS_OF,
    interval: str = "60m",
) -> DataFrame:
    """The daily run: load today's polls, roll new intraday days up to daily bars, append, check.

    Today's polls (bars on ``as_of``'s UTC day) are appended to the intraday
    table; each ticker's intraday days after its last daily bar are rolled up
    and the days not yet stored are appended to the daily table (a partial day
    is frozen as it stands); the incremental checks are written.
    """
    day = as_of.astimezone(UTC).date()
    lo = _dt.datetime.combine(day, _dt.time(), UTC)
    hi = lo + _dt.timedelta(days=1)
    today = intraday_batch(polls).where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    stored_today = intraday.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    loaded = append_and_read(merging.new_keys(today, stored_today, INTRADAY_KEY), f"{run_dir}/intraday_bars_added")
    all_intraday = intraday.select(*INTRADAY_COLUMNS).unionByName(loaded.select(*INTRADAY_COLUMNS))
    fresh = merging.bars_after_last_daily(all_intraday.where(F.col("interval") == interval), daily)
    rolled = ohlcv_rollup(fresh, interval)
    new_days = rolled.join(daily.select(*DAILY_KEY), DAILY_KEY, "left_anti")
    appended = append_and_read(new_days, f"{run_dir}/daily_bars_added")
    since = quality.incremental_scope_start(as_of, 1)
    checks = quality.run_checks(all_intraday, quality.intraday_checks(as_of), scope=F.col("ts") >= F.lit(utc_midnight(since)))
    write_snapshot(checks, f"{run_dir}/qc_results")
    return appended


def run_backfill_daily(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, years: int = 10, store: str | None = None) -> DataFrame:
    """Load the landed daily polls into the stored daily table; the rows added."""
    path = f"{output_dir(spark, 'backfill_daily', store)}/daily_bars_added"
    return backfill_daily(table(spark, root, "daily_polls"), table(spark, root, "daily_bars", store), path, as_of, years)


def run_ingest_intraday(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days_back: int = 600, store: str | None = None) -> DataFrame:
    """Load the landed intraday polls into the stored intraday table; the rows added."""
    path = f"{output_dir(spark, 'ingest_intraday', store)}/intraday_bars_added"
    return ingest_intraday(table(spark, root, "bar_polls"), table(spark, root, "intraday_bars", store), path, as_of, days_back)


def run_backfill_chunked(
    spark: SparkSession,
    root: str,
    start: _dt.date = _dt.date(2024, 12, 2),
    end: _dt.date = _dt.date(2024, 12, 31),
    chunk_days: int = 7,
    store: str | None = None,
) -> DataFrame:
    """Chunked intraday backfill from the landed polls; one status row per ticker and chunk."""
    path = f"{output_dir(spark, 'backfill_chunked', store)}/intraday_bars_added"
    return backfill_chunked(table(spark, root, "bar_polls"), table(spark, root, "intraday_bars", store), path, start, end, chunk_days)


def run_daily_flow(spark: SparkSession, root: str, as_of: _dt.datetime = DAILY_FLOW_AS_OF, interval: str = "60m", store: str | None = None) -> DataFrame:
    """The daily run over the stored tables; the daily bars appended."""
    run_dir = output_dir(spark, "daily_flow", store)
    return daily_flow(
        table(spark, root, "bar_polls"), table(spark, root, "intraday_bars", store), table(spark, root, "daily_bars", store), run_dir, as_of, interval
    )
