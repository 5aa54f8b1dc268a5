"""Jobs over scored predictions: metrics, baselines, summaries, chart tables
and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import evaluation
from barsmith.operators.datasets import chronological_split, labelled_dataset, training_rows
from barsmith.operators.latest import latest_prediction, prediction_history
from barsmith.plans.common import feature_rows, split_rows, stacked, table
from barsmith.session import new_run_dir
from barsmith.sources import files
from barsmith.sources.tables import write_snapshot


def run_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R^2 of scored predictions per ticker, horizon and run."""
    return evaluation.regression_metrics(table(spark, root, "prediction_log"))


def run_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Naive-forecast metrics on each ticker's test rows, per horizon."""
    return evaluation.baseline_metrics(split_rows(spark, root)).select(
        "ticker", "horizon", "rows_test", "baseline_mae", "baseline_rmse", "baseline_r2"
    )


def evaluation_summary_frame(spark: SparkSession, root: str) -> DataFrame:
    """The summary; the labelled datasets are written once, and both sizes and test rows come from them."""
    datasets = write_snapshot(stacked(spark, root), f"{new_run_dir(spark, 'evaluation_inputs')}/datasets_stacked")
    split = chronological_split(training_rows(datasets))
    return evaluation.evaluation_summary(datasets, split, table(spark, root, "prediction_log"), table(spark, root, "model_runs"))


def run_evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and horizon summary of baseline against model; written as a table."""
    return write_snapshot(evaluation_summary_frame(spark, root), f"{new_run_dir(spark, 'evaluation_summary')}/evaluation_summary")


def run_residual_histogram(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Forty-bin residual histogram per ticker, horizon and run."""
    return evaluation.residual_histogram(table(spark, root, "prediction_log"), bins=bins)


def run_prediction_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Axis range and MAE of actual against predicted per ticker, horizon and run."""
    return evaluation.prediction_scatter(table(spark, root, "prediction_log"))


def run_align_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each usable prediction with its naive baseline."""
    short = labelled_dataset(feature_rows(spark, root, (1,)), 1)
    return evaluation.align_baseline(table(spark, root, "prediction_log"), short)


def run_prediction_history(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """The newest ``n`` scored rows per ticker, horizon and run."""
    return prediction_history(table(spark, root, "prediction_log"), n)


def run_latest_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The newest scored prediction per ticker and horizon."""
    return latest_prediction(table(spark, root, "prediction_log")).select(
        "ticker", "horizon", "date", "pred", "actual", "run_id", "scored_at"
    )


def run_csv_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Write scored predictions as header CSVs per ticker, horizon and run, and read them back."""
    path = f"{new_run_dir(spark, 'csv_predictions')}/predictions"
    files.write_prediction_csv(table(spark, root, "prediction_log"), path)
    return files.read_prediction_csv(spark, path)


def evaluation_reports(summary: DataFrame, predictions: DataFrame, sample_rows: int = 15) -> DataFrame:
    """Nested evaluation reports: metrics structs plus the first rows of the run used."""
    runs = evaluation.latest_runs(predictions)
    used = summary.where(F.col("model_present")).select("ticker", "horizon").join(runs, ["ticker", "horizon"])
    rows = predictions.join(used, ["ticker", "horizon", "run_id"], "left_semi")
    w = Window.partitionBy("ticker", "horizon").orderBy("date")
    first = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= sample_rows)
    # At most ``sample_rows`` entries per group are gathered.
    sample = first.groupBy("ticker", "horizon").agg(
        F.array_sort(F.collect_list(F.struct("date", "actual", "pred"))).alias("sample")
    )
    have_model = F.col("model_mae").isNotNull() | F.col("model_rmse").isNotNull() | F.col("model_r2").isNotNull()
    out = summary.join(sample, ["ticker", "horizon"], "left")
    empty = F.array().cast("array<struct<date:date,actual:double,pred:double>>")
    return out.select(
        "ticker",
        "horizon",
        "rows_total",
        "rows_test",
        F.when(have_model, F.struct(F.col("model_mae").alias("mae"), F.col("model_rmse").alias("rmse"), F.col("model_r2").alias("r2"))).alias("model"),
        F.struct(F.col("baseline_mae").alias("mae"), F.col("baseline_rmse").alias("rmse"), F.col("baseline_r2").alias("r2")).alias("baseline"),
        F.coalesce("sample", empty).alias("sample"),
    )


def run_json_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested JSON evaluation report per ticker and horizon and read them back."""
    path = f"{new_run_dir(spark, 'json_reports')}/reports"
    reports = evaluation_reports(evaluation_summary_frame(spark, root), table(spark, root, "prediction_log"))
    files.write_json_reports(reports, path)
    back = files.read_json_reports(spark, path)
    return back.select("ticker", "horizon", "rows_total", "rows_test", "model", "baseline", "sample")
