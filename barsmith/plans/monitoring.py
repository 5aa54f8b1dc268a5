"""Jobs that report on data and model health and on the monitoring logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import monitoring
from barsmith.operators.datasets import chronological_split, stacked_datasets, training_rows
from barsmith.plans.common import DEFAULT_AS_OF, clean_daily_bars, feature_rows, output_dir, series_features, stacked, table, tickers_of
from barsmith.plans.evaluation import evaluation_summary_frame
from barsmith.schemas import FEATURES, HORIZONS
from barsmith.session import new_run_dir
from barsmith.sources import files
from barsmith.sources.tables import write_snapshot


def _tickers(spark: SparkSession, root: str) -> DataFrame:
    return tickers_of(table(spark, root, "daily_bars"))


def run_feature_quality_score(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per ticker data quality score of the feature table."""
    return monitoring.feature_quality_score(feature_rows(spark, root), as_of, _tickers(spark, root))


def performance_frame(spark: SparkSession, root: str, summary: DataFrame | None = None) -> DataFrame:
    summary = summary if summary is not None else evaluation_summary_frame(spark, root)
    short = summary.where(F.col("horizon") == "short").select("ticker", F.col("model_r2").alias("r2"))
    return monitoring.performance_score(_tickers(spark, root).join(short, "ticker", "left"))


def run_performance_score(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker model performance score from the short model's R^2."""
    return performance_frame(spark, root)


def run_model_staleness(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, threshold_days: int = 7) -> DataFrame:
    """Per ticker and horizon, age of the newest applicable model and whether it is stale."""
    return monitoring.model_staleness(table(spark, root, "model_runs"), _tickers(spark, root), as_of, threshold_days)


def health_frame(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    quality = monitoring.feature_quality_score(feature_rows(spark, root), as_of, _tickers(spark, root))
    staleness = monitoring.model_staleness(table(spark, root, "model_runs"), _tickers(spark, root), as_of)
    return monitoring.health_check(quality, performance_frame(spark, root), staleness, as_of)


def run_health_check(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per ticker health report; written, and its scores appended to the metric log."""
    run_dir = new_run_dir(spark, "health_check")
    report = write_snapshot(health_frame(spark, root, as_of), f"{run_dir}/health_report")
    files.append_metric_points(monitoring.health_metric_points(report), f"{run_dir}/metrics")
    return report


def run_health_alerts(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per ticker and fired health alert."""
    return monitoring.health_alerts(health_frame(spark, root, as_of))


def run_metric_history(
    spark: SparkSession, root: str, name: str = "data_quality_score", days: int = 7, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Points of one metric newer than ``days`` before ``as_of``."""
    return monitoring.metric_history(table(spark, root, "metric_points"), name, as_of, days)


def run_metric_report(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per metric summary over the last ``days`` days."""
    return monitoring.metric_report(table(spark, root, "metric_points"), as_of, days)


def run_metric_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the metric points as JSON lines per metric name and read the log back."""
    path = f"{new_run_dir(spark, 'metric_log')}/metrics"
    files.append_metric_points(table(spark, root, "metric_points"), path)
    return files.read_metric_points(spark, path)


def run_run_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` newest refresh runs with status, duration and recorded stages."""
    return monitoring.run_history(table(spark, root, "stage_log"), table(spark, root, "run_results"), n)


def run_performance_drift(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per series and month, the forecast error against that of earlier months; settled predictions are written."""
    settled = monitoring.settled_predictions(table(spark, root, "prediction_log", store), stacked(spark, root, store))
    settled = write_snapshot(settled, f"{output_dir(spark, 'performance_drift', store)}/settled_predictions")
    return monitoring.error_by_month(settled)


def run_feature_drift(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per ticker and model input, how far recent values have moved from those that the short model trains on."""
    store = output_dir(spark, "feature_drift", store)
    short = {"short": HORIZONS["short"]}
    features = series_features(clean_daily_bars(spark, root, store), tuple(short.values()))
    features = write_snapshot(features.dropna(subset=["date", *FEATURES]), f"{store}/complete_features")
    train = chronological_split(training_rows(stacked_datasets(features, short))).where("split = 'train'")
    last = train.groupBy("ticker").agg(F.max(F.struct("date", "seq")).alias("last"))
    recent = features.join(last, "ticker").where(F.struct("date", "seq") > F.col("last"))
    values = monitoring.feature_values(train.select("ticker", *FEATURES), recent.select("ticker", *FEATURES), FEATURES, features.count())
    ranges = write_snapshot(monitoring.in_ranges(values), f"{store}/feature_values")
    return write_snapshot(monitoring.feature_drift(ranges), f"{store}/feature_drift")
