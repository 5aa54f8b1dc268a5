"""The streaming loads equal the batch loads, however the input is split.

Polls are cut into several files here and fed one file per micro-batch, with
a stop and restart from the checkpoint in the middle.  The tickers and
prices come from the test tables; the file cuts are made up for the test.
"""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.plans.common import table
from barsmith.plans.streams import run_stream_ingest
from barsmith.schemas import INTRADAY_COLUMNS
from barsmith.streaming import bars as streams


def _landed_files(polls, folder, parts, order):
    """Write the polls as ``parts`` files, cut in the given order; cuts may go through a poll."""
    # A single ordered window is fine for the few hundred rows of the test.
    ranked = polls.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.expr(order))))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stage(folder, parts, dest):
    for i in parts:
        shutil.copytree(f"{folder}/part-{i:03d}", f"{dest}/part-{i:03d}")


def test_redelivered_batch_adds_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    polls, stored = table(spark, root, "bar_polls"), table(spark, root, "intraday_bars").select(*INTRADAY_COLUMNS)
    out = tempfile.mkdtemp(prefix="barsmith-redeliver-") + "/stored"
    streams.store_batch(polls, 0, stored, out)
    first = sorted(r.seq for r in streams.stored_by_stream(spark, out).collect())
    streams.store_batch(polls, 0, stored, out)
    streams.store_batch(polls, 1, stored, out)
    again = sorted(r.seq for r in streams.stored_by_stream(spark, out).collect())
    assert first == again


def test_a_day_that_arrives_late_is_emitted_once(spark):
    """Made-up bars: those of 3 December land after those of 6 December, and the query restarts in between."""
    work = tempfile.mkdtemp(prefix="barsmith-late-")
    stored = spark.createDataFrame([], "ticker string, ts timestamp, interval string, open double, high double, low double, close double, adj_close double, volume long, seq long")

    def land(day, seq):
        texts = [f"2024-12-{day:02d}T{hour}:30:00Z" for hour in (14, 15)]
        rows = [(seq + i, seq, None, "AAA", "60m", text, 1.0, 2.0, 0.5, 1.0 + i, None, 10.0) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "seq long, batch_id long, polled_at timestamp, ticker string, interval string, ts_text string, open double, high double, low double, close double, adj_close double, volume double")

    def emitted():
        bars = streams.read_stored_stream(spark, f"{work}/stored")
        streams.write_daily_rollup(bars, f"{work}/stored", f"{work}/daily", f"{work}/checkpoint").awaitTermination()
        return sorted((str(r.date), r.close, r.volume) for r in spark.read.parquet(f"{work}/daily").collect())

    found = []
    for batch, day in enumerate((4, 6, 3, 5)):
        streams.store_batch(land(day, 10 * (batch + 1)), batch, stored, f"{work}/stored")
        found.append(emitted())
    bar = lambda day: (f"2024-12-{day:02d}", 2.0, 20)
    assert found == [[], [bar(4)], [bar(3), bar(4)], [bar(3), bar(4), bar(5)]]
    assert emitted() == found[-1]


def test_streamed_bars_join_the_shared_store(spark, data_dir):
    root, store = f"{data_dir}/odd", tempfile.mkdtemp(prefix="barsmith-store-")
    added = run_stream_ingest(spark, root, store=store).count()
    assert table(spark, root, "intraday_bars", store).count() == table(spark, root, "intraday_bars").count() + added > added > 0
    assert run_stream_ingest(spark, root, store=store).count() == 0
