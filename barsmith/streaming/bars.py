"""Streaming bar loads: store each intraday key once, roll closed days up.

``store_new_bars`` gives the rows of the batch load, however the polls are cut
into files and in whatever order these arrive.  A micro-batch cannot know
whether an earlier arrival of a key, or the rest of a poll, is still to come.
So it stores candidates: its first arrival of each key, unless one at least as
early is stored already.  ``stored_by_stream`` settles them on reading: the
first arrival of each key counts, and a poll's adjusted close is judged over
the whole poll.

Candidates lie in ``candidates/day=<bar day>/batch=<id>``, so a micro-batch
reads only the days it touches.  ``polls/batch-<id>`` lists the polls that
carry an adjusted close.  It is written last and marks the batch as complete;
a batch delivered again rewrites what it wrote or is skipped.

``check_batch`` runs the intraday quality checks over the ticker-days each
micro-batch touched and writes them under the batch id.

``write_daily_rollup`` reads the candidates back as a file stream and emits each
ticker's UTC day once, when the greatest bar time seen minus the lateness passes
its end.  It keeps its own record of the ticker-days seen and emitted, because a
watermark would silently drop a day whose bars all arrive late.  Such a day is
emitted with the batch that brings it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions import utc_date, utc_midnight
from barsmith.operators import merging, quality
from barsmith.operators.cleaning import first_per_key
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.schemas import BAR_POLLS, INTRADAY_BARS, INTRADAY_COLUMNS, INTRADAY_KEY
from barsmith.sources.landed import INTRADAY_REQUIRED, coerce_bars, require_columns
from barsmith.sources.tables import folder_names, hadoop_path, path_exists

BATCH_PREFIX = "batch-"
CANDIDATES = "candidates"
POLLS = "polls"
CANDIDATE_ROWS = T.StructType([*INTRADAY_BARS.fields, BAR_POLLS["batch_id"]])
"""A bar with the poll it came from; ``adj_close`` is as sent."""


def read_poll_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed intraday polls at ``path`` (a folder of files, or one file) as a stream."""
    reader = spark.readStream.schema(BAR_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_source(spark, path))


def _stream_source(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a glob naming just it."""
    found, fs = hadoop_path(spark, path)
    if fs.exists(found) and fs.getFileStatus(found).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def _batch_dir(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def _last_complete(spark: SparkSession, folder: str) -> int | None:
    """Id of the newest complete batch under ``folder``; batches complete in order."""
    for name in reversed(folder_names(spark, folder)):
        if name.startswith(BATCH_PREFIX) and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return int(name.removeprefix(BATCH_PREFIX))
    return None


def _candidates(spark: SparkSession, out_dir: str, before_batch: int, days: Iterable[_dt.date] | None = None) -> DataFrame:
    """Candidates of the batches before ``before_batch``, for all bar days or only ``days``."""
    root = f"{out_dir.rstrip('/')}/{CANDIDATES}"
    wanted = None if days is None else {f"day={day}" for day in days}
    folders = [f"{root}/{name}" for name in folder_names(spark, root) if name.startswith("day=") and (wanted is None or name in wanted)]
    schema = T.StructType([*CANDIDATE_ROWS.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).where(F.col("batch") < before_batch)


def _with_adj_close(rows: DataFrame, out_dir: str) -> DataFrame:
    """Fill ``adj_close`` from ``close`` where no row of the whole poll has one."""
    spark = rows.sparkSession
    polls = f"{out_dir.rstrip('/')}/{POLLS}"
    if _last_complete(spark, polls) is None:
        return rows
    sent = spark.read.schema("batch_id long").parquet(f"{polls}/{BATCH_PREFIX}*").distinct()
    sent = sent.select(F.col("batch_id").alias("_poll"), F.lit(True).alias("_has_adj"))
    joined = rows.join(sent, F.col("batch_id").eqNullSafe(F.col("_poll")), "left")
    return joined.withColumn("adj_close", F.when(F.col("_has_adj"), F.col("adj_close")).otherwise(F.col("close"))).select(*rows.columns)


def stored_by_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows stored by all complete batches: the first arrival of each new key."""
    last = _last_complete(spark, f"{out_dir.rstrip('/')}/{POLLS}")
    if last is None:
        return spark.createDataFrame([], INTRADAY_BARS)
    first = first_per_key(_candidates(spark, out_dir, last + 1), INTRADAY_KEY)
    return _with_adj_close(first, out_dir).select(*INTRADAY_COLUMNS)


def store_batch(
    batch: DataFrame,
    batch_id: int,
    stored: DataFrame,
    out_dir: str,
    qc_dir: str | None = None,
    as_of: _dt.datetime | None = None,
) -> None:
    """Store the candidates of one micro-batch, then check the ticker-days it touched.

    ``stored`` is the table as it stood when the stream began.  A batch that is
    complete was delivered before and is skipped; an incomplete one is
    rewritten.  Stored rows and earlier candidates are read only for the days
    of the batch.  With ``qc_dir``, the intraday checks are written under the
    batch id.
    """
    spark = batch.sparkSession
    marker = _batch_dir(f"{out_dir.rstrip('/')}/{POLLS}", batch_id)
    qc_target = _batch_dir(qc_dir, batch_id) if qc_dir else None
    store_done = path_exists(spark, f"{marker}/_SUCCESS")
    qc_done = qc_target is None or path_exists(spark, f"{qc_target}/_SUCCESS")
    if store_done and qc_done:
        return
    # The parsed batch feeds the list of days, the joins and the checks: parse it once.
    require_columns(batch, INTRADAY_REQUIRED)
    parsed = coerce_bars(batch).where(F.col("ticker").isNotNull()).select(*CANDIDATE_ROWS.fieldNames())
    parsed = parsed.withColumn("day", utc_date("ts")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = sorted(row.day for row in parsed.select("day").distinct().collect())
        if days:
            in_range = (F.col("ts") >= F.lit(utc_midnight(days[0]))) & (F.col("ts") < F.lit(utc_midnight(days[-1] + _dt.timedelta(days=1))))
            stored = stored.select(*INTRADAY_COLUMNS).where(in_range)
        if days and not store_done:
            earlier = _candidates(spark, out_dir, batch_id, days)
            earlier = earlier.groupBy(*INTRADAY_KEY).agg(F.min("seq").alias("_earliest"))
            added = merging.new_keys(parsed, stored, INTRADAY_KEY).join(earlier, INTRADAY_KEY, "left")
            (
                added.where(F.col("_earliest").isNull() | (F.col("seq") < F.col("_earliest")))
                .select(*parsed.columns, F.lit(batch_id).cast("long").alias("batch"))
                .repartition("day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch")
                .parquet(f"{out_dir.rstrip('/')}/{CANDIDATES}")
            )
        if not store_done:
            sent = F.col("adj_close").isNotNull() & ~F.isnan("adj_close")
            batch.where(sent).select("batch_id").distinct().write.mode("overwrite").parquet(marker)
        if not qc_done:
            check_batch(parsed, days, batch_id, stored, out_dir, qc_target, as_of)
    finally:
        parsed.unpersist()


# Result rows of the per-batch checks.
QC_BATCH_RESULTS = "batch_id long, ticker string, name string, level string, value long"


def check_batch(parsed: DataFrame, days: list[_dt.date], batch_id: int, stored: DataFrame, out_dir: str, qc_target: str, as_of=None) -> None:
    """Intraday checks over every stored row of the ticker-days ``parsed`` touched."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    streamed = first_per_key(_candidates(parsed.sparkSession, out_dir, batch_id + 1, days), INTRADAY_KEY)
    every = stored.select(*INTRADAY_COLUMNS).unionByName(streamed.select(*INTRADAY_COLUMNS))
    touched = parsed.select("ticker", "day").distinct()
    rows = every.withColumn("day", utc_date("ts")).join(touched, ["ticker", "day"], "left_semi").drop("day")
    checks = quality.run_checks(rows, quality.intraday_checks(as_of))
    checks.select(F.lit(batch_id).cast("long").alias("batch_id"), *quality.CHECK_RESULT_COLUMNS).write.mode("overwrite").parquet(qc_target)


def store_new_bars(
    polls: DataFrame,
    stored: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    qc_dir: str | None = None,
    as_of: _dt.datetime | None = None,
) -> StreamingQuery:
    """Start the query that stores each new intraday key once, first arrival winning.

    ``polls`` is a stream of landed polls; ``stored`` the intraday table as it
    stood when the stream began.  With ``available_now`` the query processes
    what has landed and stops; otherwise it triggers every ``processing_time``.
    With ``qc_dir`` each batch is also checked (see ``check_batch``); ``as_of``
    fixes the check time, which is otherwise the time the batch runs.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, stored, out_dir, qc_dir, as_of)

    writer = polls.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_batch_checks(spark: SparkSession, qc_dir: str) -> DataFrame:
    """Every per-batch check result written so far."""
    if _last_complete(spark, qc_dir.rstrip("/")) is None:
        return spark.createDataFrame([], QC_BATCH_RESULTS)
    return spark.read.schema(QC_BATCH_RESULTS).parquet(f"{qc_dir.rstrip('/')}/{BATCH_PREFIX}*")


def read_stored_stream(spark: SparkSession, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The candidates ``store_new_bars`` writes, as a stream of files."""
    reader = spark.readStream.schema(CANDIDATE_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{out_dir.rstrip('/')}/{CANDIDATES}/day=*/batch=*/*.parquet")


def _batches_before(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by the batches before ``batch_id`` under ``folder``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch long").parquet(folder).where(F.col("batch") < batch_id).drop("batch")


def emit_closed_days(
    batch: DataFrame, batch_id: int, stored_dir: str, out_dir: str, interval: str = "60m", lateness: str = "1 hour"
) -> None:
    """Append the daily bars of all ticker-days that are closed by now and not emitted yet.

    ``out_dir/_seen`` has one row for each ticker-day of a batch with its latest
    bar time.  A batch that is complete was delivered before and is skipped.
    Values come from the bars stored for these days, and only those are read.
    """
    spark, out = batch.sparkSession, out_dir.rstrip("/")
    target, seen_days = f"{out}/batch={batch_id}", f"{out}/_seen"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    touched = batch.where(F.col("interval") == interval).groupBy("ticker", utc_date("ts").alias("date")).agg(F.max("ts").alias("latest"))
    touched.write.mode("overwrite").parquet(f"{seen_days}/batch={batch_id}")
    seen = _batches_before(spark, seen_days, "ticker string, date date, latest timestamp", batch_id + 1)
    # The mark's own day is still open, all earlier ones have ended.
    open_day = seen.agg(utc_date(F.max("latest") - F.expr(f"INTERVAL {lateness}"))).first()[0]
    ended = seen.where(F.col("date") < F.lit(open_day)).select("ticker", "date").distinct()
    due = ended.join(_batches_before(spark, out, "ticker string, date date", batch_id), ["ticker", "date"], "left_anti")
    due = due.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [row.date for row in due.select("date").distinct().collect()]
        complete = _last_complete(spark, f"{stored_dir.rstrip('/')}/{POLLS}")
        stored = _candidates(spark, stored_dir, -1 if complete is None else complete + 1, days).where(F.col("interval") == interval)
        bars = _with_adj_close(first_per_key(stored.join(due, (stored.ticker == due.ticker) & (stored.day == due.date), "left_semi"), INTRADAY_KEY), stored_dir)
        ohlcv_rollup(bars, interval).write.mode("overwrite").parquet(target)
    finally:
        due.unpersist()


def write_daily_rollup(
    candidates: DataFrame,
    stored_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    interval: str = "60m",
    lateness: str = "1 hour",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the query that appends each closed ticker-day to the daily table at ``out_dir``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        emit_closed_days(batch, batch_id, stored_dir, out_dir, interval, lateness)

    writer = candidates.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
