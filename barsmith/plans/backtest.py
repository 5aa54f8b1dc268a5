"""Backtest of the forecasts, as they would have been made year by year."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import models
from barsmith.operators.datasets import stacked_datasets, training_rows
from barsmith.operators.evaluation import METRIC_NAMES, baseline_forecast, metric_aggregates
from barsmith.plans.common import clean_daily_bars, output_dir, series_features
from barsmith.schemas import HORIZONS
from barsmith.sources.tables import write_snapshot


def dated_training_rows(clean: DataFrame) -> DataFrame:
    """Model-ready rows of both horizons with ``label_date``, the day on which a row's label became known."""
    return training_rows(stacked_datasets(series_features(clean, tuple(HORIZONS.values()), label_dates=True)))


def known_before(rows: DataFrame, year: int) -> DataFrame:
    """Rows whose label was known before the year began."""
    return rows.where(F.year("label_date") < year)


def run_walk_forward_backtest(spark: SparkSession, root: str, fits_at_once: int = 4, store: str | None = None, **params) -> DataFrame:
    """Refit on what was known before each year, score that year, and compare with the naive baseline.

    One row per horizon and year with rows to train on and to test.  All scored
    rows are written.  The loop is over calendar years; as every fit has many
    short jobs, several run side by side.
    """
    store = output_dir(spark, "walk_forward_backtest", store)
    rows = write_snapshot(dated_training_rows(clean_daily_bars(spark, root, store)), f"{store}/dated_training_rows")
    tested = rows.groupBy("horizon", F.year("date").alias("year")).agg(F.count("*").alias("rows_test"))
    known = rows.groupBy("horizon", F.year("label_date").alias("known")).agg(F.count("*").alias("n"))
    sizes = tested.join(known, "horizon").where("known < year").groupBy("horizon", "year", "rows_test").agg(F.sum("n").alias("rows_train"))
    sizes = write_snapshot(sizes, f"{store}/backtest_sizes")
    years: dict[int, list[str]] = {}
    for found in sizes.orderBy("year", "horizon").collect():
        years.setdefault(found.year, []).append(found.horizon)

    def score_year(year: int) -> DataFrame:
        train = known_before(rows, year).withColumn("split", F.lit("train"))
        fitted = models.fit_per_horizon(train, lambda: models.forest_pipeline(**params), years[year])
        return models.score(fitted, rows.where(F.year("date") == year)).withColumn("year", F.lit(year))

    columns = [f"{kind}_{name}" for kind in ("baseline", "model") for name in METRIC_NAMES]
    if not years:
        return sizes.select("horizon", "year", "rows_train", "rows_test", *[F.lit(None).cast("double").alias(c) for c in columns])
    with ThreadPool(min(fits_at_once, len(years))) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(score_year), years))
    scored = write_snapshot(scored, f"{store}/backtest_predictions").withColumn("_baseline", baseline_forecast())
    metrics = scored.groupBy("horizon", "year").agg(*metric_aggregates("_baseline", "label", "baseline_"), *metric_aggregates("pred", "label", "model_"))
    return sizes.join(metrics, ["horizon", "year"]).select("horizon", "year", "rows_train", "rows_test", *columns)
