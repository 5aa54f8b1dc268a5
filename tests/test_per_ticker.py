"""One forest per ticker: exact splits, no influence between tickers, and saved models that predict the same."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barsmith.operators.forests import fit_forests, predict_forests
from barsmith.plans.common import table
from barsmith.plans.per_ticker import run_train_per_ticker
from barsmith.schemas import FEATURES
from barsmith.sources.tables import write_snapshot


def saver():
    folder = tempfile.mkdtemp(prefix="barsmith-forests-")
    return lambda rows, name: write_snapshot(rows, f"{folder}/{name}")


def made_up_rows(spark, series: int):
    """Invented series whose label is a step of one feature, another one for each series."""
    rows = spark.range(series * 300).select(
        F.lit("short").alias("horizon"), F.format_string("T%02d", F.col("id") % series).alias("ticker"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") / series).cast("int")).alias("date"), F.col("id").alias("seq"),
        *[((F.xxhash64("id", F.lit(i)) % 1000) / 1000).alias(name) for i, name in enumerate(FEATURES)],
    )
    return rows.withColumn("label", F.when(F.element_at(F.array(*FEATURES), (F.col("seq") % series % 10 + 1).cast("int")) > 0, 2.0).otherwise(-1.0))


def test_each_series_learns_its_own_step(spark):
    rows = made_up_rows(spark, 3)
    scored = predict_forests(fit_forests(rows, saver(), trees=10, depth=2), rows).toPandas()
    assert len(scored) == 900 and np.abs(scored.pred - scored.label).mean() < 0.2


def test_other_series_change_nothing_and_add_no_jobs(spark):
    rows, tracker, jobs, found = made_up_rows(spark, 12), spark.sparkContext.statusTracker(), [], []
    for count in (2, 12):
        spark.sparkContext.setJobGroup(f"forests-{count}", "fit")
        forests = fit_forests(rows.where(F.col("seq") % 12 < count), saver(), trees=5, depth=3)
        jobs.append(len(tracker.getJobIdsForGroup(f"forests-{count}")))
        found.append(forests.where("ticker < 'T02'").orderBy("ticker").collect())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found[0] == found[1] and len(found[0]) == 2
    assert jobs[1] <= jobs[0] + 2


def test_long_and_short_series_grow_the_same_forest(spark):
    rows = made_up_rows(spark, 2)
    whole, cut = (predict_forests(fit_forests(rows, saver(), trees=5, depth=3, whole_rows=most), rows).orderBy("seq").toPandas() for most in (300, 299))
    assert (whole.pred == cut.pred).all()


def test_series_that_fit_in_a_task_exchange_no_counts(spark):
    written = []

    def save(rows, name):
        written.append(name)
        return saver()(rows, name)

    assert fit_forests(made_up_rows(spark, 3), save, trees=5, depth=3).count() == 3
    assert "forest_levels" not in written and "forest_rows" not in written


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_reports_every_ticker_and_saves_its_models(spark, data_dir, tables):
    root, store = f"{data_dir}/{tables}", tempfile.mkdtemp(prefix="barsmith-store-")
    report = run_train_per_ticker(spark, root, trees=5, store=store).toPandas()
    tickers = table(spark, root, "daily_bars").select("ticker").distinct().count()
    assert len(report) == 2 * tickers == len(report.drop_duplicates(["ticker", "horizon"]))
    trained = report[report.status == "trained"]
    assert len(trained) and (trained.model_rmse >= trained.model_mae).all() and (trained.model_mae >= 0).all() and (trained.model_r2 <= 1).all()
    assert report[report.status == "skipped"][["baseline_mae", "model_mae"]].isna().all(axis=None)
    runs = spark.read.parquet(f"{store}/model_runs").toPandas()
    assert set(zip(runs.ticker, runs.horizon)) == set(zip(trained.ticker, trained.horizon)) and runs.path.is_unique
    one = runs.iloc[0]
    model = spark.read.parquet(one.path).withColumns({"horizon": F.lit(one.horizon), "ticker": F.lit(one.ticker)})
    logged = spark.read.parquet(f"{store}/test_predictions").where((F.col("ticker") == one.ticker) & (F.col("horizon") == one.horizon)).drop("snapshot")
    again = predict_forests(model, logged.drop("pred"))
    assert sorted(map(tuple, again.select("seq", "pred").collect())) == sorted(map(tuple, logged.select("seq", "pred").collect()))
