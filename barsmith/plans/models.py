"""Jobs that fit, save, load and apply the per-horizon models."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import models
from barsmith.operators.evaluation import baseline_forecast, metric_aggregates, model_applies
from barsmith.plans.common import UTC, newest_features, split_rows, stacked, table
from barsmith.schemas import HORIZONS
from barsmith.session import new_run_dir
from barsmith.sources import files
from barsmith.sources.tables import append, write_snapshot


def save_models(fitted: dict[str, PipelineModel], run_dir: str, algorithm: str) -> DataFrame | None:
    """Save each horizon's model under its own path; returns the model-run records."""
    records = []
    for horizon, model in fitted.items():
        path = f"{run_dir}/models/{algorithm}_{horizon}"
        model.write().save(path)
        records.append((None, horizon, algorithm, path, _dt.datetime.now(UTC)))
    return records


def record_model_runs(spark: SparkSession, records, path: str) -> None:
    """Append model-run records (pooled models have a NULL ticker)."""
    df = spark.createDataFrame(records, "ticker string, horizon string, algorithm string, path string, trained_at timestamp")
    append(df, path)


def train_and_save(spark: SparkSession, rows: DataFrame, run_dir: str, algorithm: str = "random_forest", **params):
    factory = (lambda: models.forest_pipeline(**params)) if algorithm == "random_forest" else models.linear_pipeline
    fitted = models.fit_per_horizon(rows, factory)
    records = save_models(fitted, run_dir, algorithm)
    record_model_runs(spark, records, f"{run_dir}/model_runs")
    return fitted, records


def saved_split(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """The split training rows, written once for all fits and scores of a job."""
    return write_snapshot(split_rows(spark, root), f"{run_dir}/split_rows")


def run_train_forest(spark: SparkSession, root: str, **params) -> DataFrame:
    """Fit, save and record a pooled forest per horizon; train and test metrics per horizon."""
    run_dir = new_run_dir(spark, "train_forest")
    rows = saved_split(spark, root, run_dir)
    fitted, _ = train_and_save(spark, rows, run_dir, "random_forest", **params)
    return models.split_metrics(models.score(fitted, rows))


def run_train_linear(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save a least-squares model per horizon; its intercept and coefficients."""
    run_dir = new_run_dir(spark, "train_linear")
    fitted, _ = train_and_save(spark, saved_split(spark, root, run_dir), run_dir, "linear")
    return models.linear_terms(spark, fitted)


def run_predict_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Score each horizon's test rows with its saved model (loaded back); predictions written as CSV."""
    run_dir = new_run_dir(spark, "predict_holdout")
    rows = saved_split(spark, root, run_dir)
    _, records = train_and_save(spark, rows, run_dir)
    loaded = {horizon: PipelineModel.load(path) for _, horizon, _, path, _ in records}
    test = rows.where(F.col("split") == "test")
    scored = models.score(loaded, test).select("horizon", "ticker", "date", "seq", "pred", F.col("label").alias("actual"))
    scored = write_snapshot(scored, f"{run_dir}/holdout_predictions")
    files.write_prediction_csv(scored, f"{run_dir}/prediction_csv", by=("horizon",), within="date")
    return scored


def run_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importances of each horizon's fitted forest, largest first."""
    run_dir = new_run_dir(spark, "feature_importance")
    fitted, _ = train_and_save(spark, saved_split(spark, root, run_dir), run_dir)
    return models.feature_importance(spark, fitted)


def forecasts(spark: SparkSession, root: str, run_dir: str, saved: dict[str, str] | None = None) -> DataFrame:
    """Latest forecast per ticker and horizon.

    ``saved`` gives the path of each horizon's saved model; without it pooled
    forests are fitted first.
    """
    if saved:
        fitted = {horizon: PipelineModel.load(path) for horizon, path in saved.items()}
    else:
        fitted, _ = train_and_save(spark, saved_split(spark, root, run_dir), run_dir)
    latest = newest_features(spark, root)
    tickers = table(spark, root, "daily_bars").select("ticker").distinct()
    pairs = tickers.select("ticker", F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"))
    availability = model_applies(table(spark, root, "model_runs"), pairs)
    return models.latest_forecast(latest, fitted, availability)


def run_latest_forecast(spark: SparkSession, root: str, saved: dict[str, str] | None = None) -> DataFrame:
    """Forecast from every ticker's newest feature row for both horizons; written as a table."""
    run_dir = new_run_dir(spark, "latest_forecast")
    return write_snapshot(forecasts(spark, root, run_dir, saved), f"{run_dir}/forecasts")


def run_forecast_comparison(spark: SparkSession, root: str, saved: dict[str, str] | None = None) -> DataFrame:
    """Both horizons' forecasts side by side per ticker."""
    run_dir = new_run_dir(spark, "forecast_comparison")
    fc = write_snapshot(forecasts(spark, root, run_dir, saved), f"{run_dir}/forecasts")
    return models.forecast_comparison(fc)


def run_train_evaluate(spark: SparkSession, root: str, **params) -> DataFrame:
    """Train a pooled forest per horizon, score the test rows, and compare with the naive baseline."""
    run_dir = new_run_dir(spark, "train_evaluate")
    rows = saved_split(spark, root, run_dir)
    fitted, _ = train_and_save(spark, rows, run_dir, "random_forest", **params)
    test = rows.where(F.col("split") == "test")
    scored = write_snapshot(models.score(fitted, test), f"{run_dir}/test_predictions")
    files.write_prediction_csv(scored.withColumnRenamed("label", "actual"), f"{run_dir}/prediction_csv", by=("horizon",), within="date")
    totals = stacked(spark, root).groupBy("horizon").agg(F.count(F.lit(1)).alias("rows_total"))
    metrics = scored.withColumn("_baseline", baseline_forecast()).groupBy("horizon").agg(
        *metric_aggregates("_baseline", "label", "baseline_"), *metric_aggregates("pred", "label", "model_")
    )
    summary = totals.join(metrics, "horizon", "left").select(
        "horizon",
        "rows_total",
        F.coalesce("baseline_n", F.lit(0).cast("bigint")).alias("rows_test"),
        F.lit(True).alias("model_present"),
        "baseline_mae", "baseline_rmse", "baseline_r2",
        "model_mae", "model_rmse", "model_r2",
    )
    return write_snapshot(summary, f"{run_dir}/evaluation_summary")
