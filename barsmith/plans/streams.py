"""Streaming jobs: landed polls to stored intraday bars, and closed days to daily bars.

Both run with an ``availableNow`` trigger: they process everything that has
landed, stop, and leave a checkpoint so the next run resumes from there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans.common import DEFAULT_AS_OF, table
from barsmith.schemas import INTRADAY_COLUMNS
from barsmith.session import new_run_dir
from barsmith.sources.tables import append_and_read, table_path
from barsmith.streaming import bars as streams

ROLLUP_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]


def ingest_stream(
    spark: SparkSession,
    root: str,
    run_dir: str,
    max_files_per_trigger: int | None = None,
    qc_dir: str | None = None,
    as_of: _dt.datetime | None = None,
    store: str | None = None,
) -> str:
    """Run the storing query over the landed polls until they are consumed; returns its output folder."""
    out = f"{run_dir}/intraday_bars_added"
    polls = streams.read_poll_stream(spark, table_path(root, "bar_polls"), max_files_per_trigger)
    query = streams.store_new_bars(
        polls, table(spark, root, "intraday_bars", store), out, f"{run_dir}/checkpoints/ingest", qc_dir=qc_dir, as_of=as_of
    )
    query.awaitTermination()
    return out


def rollup_stream(spark: SparkSession, stored_dir: str, run_dir: str, lateness: str = "1 hour") -> str:
    """Run the daily roll-up query over the stored bars until consumed; returns its output folder."""
    out = f"{run_dir}/daily_bars_added"
    bars = streams.read_stored_stream(spark, stored_dir)
    query = streams.write_daily_rollup(bars, stored_dir, out, f"{run_dir}/checkpoints/daily_rollup", lateness=lateness)
    query.awaitTermination()
    return out


def run_stream_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the landed intraday polls through the stream; the rows it stored.

    With ``store`` they are appended to its intraday table once the stream has
    consumed what landed, and keys that this table already has are left out.
    """
    run_dir = new_run_dir(spark, "stream_ingest")
    out = ingest_stream(spark, root, run_dir, store=store)
    rows = streams.stored_by_stream(spark, out).select(*INTRADAY_COLUMNS)
    return append_and_read(rows, f"{store.rstrip('/')}/intraday_bars_added") if store else rows


def run_stream_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored intraday bars into closed daily bars; the days emitted."""
    run_dir = new_run_dir(spark, "stream_daily_rollup")
    stored = ingest_stream(spark, root, run_dir)
    out = rollup_stream(spark, stored, run_dir)
    return spark.read.parquet(out).select(*ROLLUP_COLUMNS)


def run_stream_qc(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store the landed polls through the stream, checking each batch's ticker-days; the check rows."""
    run_dir = new_run_dir(spark, "stream_qc")
    qc_dir = f"{run_dir}/qc_results"
    ingest_stream(spark, root, run_dir, qc_dir=qc_dir, as_of=as_of)
    return streams.read_batch_checks(spark, qc_dir)
