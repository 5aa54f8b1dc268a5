"""Feature refresh: clean both bar tables, gate tickers on size, rebuild the
feature table and validate it, recording one stage row per stage.

Row counts come from ``DataFrame.observe`` on the writes themselves, so no
stage scans its output a second time to count it.  The first failed stage
ends the run; the run result is recorded only when every stage succeeds.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import cleaning, features, quality
from barsmith.plans.common import UTC, output_dir, series_features, table
from barsmith.schemas import DAILY_COLUMNS, INTRADAY_COLUMNS, RUN_RESULTS, STAGE_LOG
from barsmith.sources.tables import append, write_snapshot

ALL_TICKERS = "ALL"


class StageFailed(Exception):
    """A stage's own check did not hold; the run stops there."""


def _observed_write(df: DataFrame, table_dir: str, name: str) -> tuple[DataFrame, int]:
    obs = Observation(name)
    written = write_snapshot(df.observe(obs, F.count(F.lit(1)).alias("rows")), table_dir)
    return written, int(obs.get["rows"])


class _Recorder:
    def __init__(self, spark: SparkSession, run_dir: str, run_id: str, ticker: str):
        self.spark, self.run_dir, self.run_id, self.ticker = spark, run_dir, run_id, ticker
        self.started = time.perf_counter()

    def stage(self, name: str, status: str, rows: int, seconds: float, error: str | None = None) -> None:
        row = (self.run_id, self.ticker, _dt.datetime.now(UTC), name, status, rows, seconds, error)
        append(self.spark.createDataFrame([row], STAGE_LOG), f"{self.run_dir}/stage_log")

    def result(self) -> None:
        row = (self.run_id, self.ticker, _dt.datetime.now(UTC), "success", time.perf_counter() - self.started)
        append(self.spark.createDataFrame([row], RUN_RESULTS), f"{self.run_dir}/run_results")


def refresh_features(
    daily: DataFrame,
    intraday: DataFrame,
    run_dir: str,
    min_clean_rows: int = 100,
    min_feature_rows: int = 100,
) -> DataFrame:
    """Run the three stages under ``run_dir``; returns the written feature table.

    * ``data_cleaning`` writes clean daily and intraday tables and their
      profiles; a ticker passes with at least ``min_clean_rows`` clean daily rows.
    * ``feature_engineering`` writes the feature table of the passing tickers,
      one row per clean daily row.
    * ``validation`` requires ``min_feature_rows`` dated feature rows per
      passing ticker.

    On a failed stage the feature table is empty when it was not yet written.
    """
    spark = daily.sparkSession
    run_id = _dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rec = _Recorder(spark, run_dir, run_id, ALL_TICKERS)
    feature_table = None

    def run_stage(name: str, body):
        start = time.perf_counter()
        try:
            produced, rows = body()
        except Exception as exc:
            rec.stage(name, "failed", 0, time.perf_counter() - start, f"{type(exc).__name__}: {exc}")
            if isinstance(exc, StageFailed):
                return None
            raise
        rec.stage(name, "success", rows, time.perf_counter() - start)
        return produced

    def cleaning_stage():
        clean_d, n_daily = _observed_write(cleaning.clean_daily(daily.select(*DAILY_COLUMNS)), f"{run_dir}/clean_daily", "clean_daily")
        clean_h, n_hourly = _observed_write(cleaning.clean_hourly(intraday.select(*INTRADAY_COLUMNS)), f"{run_dir}/clean_hourly", "clean_hourly")
        write_snapshot(quality.profile_daily(clean_d), f"{run_dir}/profile_daily")
        write_snapshot(quality.profile_bars(clean_h), f"{run_dir}/profile_hourly")
        passing = clean_d.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_clean_rows)
        passing = write_snapshot(passing.select("ticker"), f"{run_dir}/passing_tickers")
        if passing.isEmpty():
            raise StageFailed(f"no ticker has {min_clean_rows} clean daily rows")
        return (clean_d, passing), n_daily + n_hourly

    cleaned = run_stage("data_cleaning", cleaning_stage)
    if cleaned is not None:
        clean_d, passing = cleaned

        def feature_stage():
            rows = clean_d.join(passing, "ticker", "left_semi")
            out = series_features(rows).select(*features.FEATURE_TABLE_COLUMNS)
            return _observed_write(out, f"{run_dir}/features", "features")

        feature_table = run_stage("feature_engineering", feature_stage)
        if feature_table is not None:

            def validation_stage():
                dated = feature_table.where(F.col("date").isNotNull())
                counts = dated.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"))
                per = passing.join(counts, "ticker", "left")
                outcome = per.agg(
                    F.count_if(F.coalesce("_n", F.lit(0)) < min_feature_rows).alias("short"),
                    F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                ).first()
                if outcome.short:
                    raise StageFailed(f"{outcome.short} tickers have fewer than {min_feature_rows} feature rows")
                return True, int(outcome.rows)

            if run_stage("validation", validation_stage) is not None:
                rec.result()

    if feature_table is None:
        # The feature table's columns with no rows; Spark folds the false filter away.
        shape = features.daily_features(cleaning.clean_daily(daily.select(*DAILY_COLUMNS)))
        return shape.select(*features.FEATURE_TABLE_COLUMNS).where(F.lit(False))
    return feature_table


def run_refresh_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh clean tables and features of every ticker; the written feature table."""
    run_dir = output_dir(spark, "refresh_features", store)
    return refresh_features(table(spark, root, "daily_bars", store), table(spark, root, "intraday_bars", store), run_dir)
