"""A register of saved models, and the jobs that work with it: daily scoring and scheduled retraining.

A store keeps every trained model under a path of its own and one record for
each.  The newest record of a horizon names the model that forecasts use;
earlier models stay.  Each ticker's last trained row is saved beside the model,
so that scoring knows which rows are new to it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import models
from barsmith.operators.evaluation import metric_aggregates
from barsmith.plans.common import UTC, clean_daily_bars, output_dir, series_features, split_clean_bars, table
from barsmith.plans.models import record_model_runs
from barsmith.schemas import FEATURES, HORIZONS, label_name
from barsmith.sources.tables import append_load, path_exists, write_snapshot

RETRAINING_DATES = (_dt.date(2024, 6, 30), _dt.date(2024, 12, 22))


def train_into(spark: SparkSession, rows: DataFrame, store: str, **params) -> dict[str, str]:
    """Fit a forest per horizon on the train rows and make it the store's current model; the paths by horizon."""
    fitted = models.fit_per_horizon(rows, lambda: models.forest_pipeline(**params))
    trained_at = _dt.datetime.now(UTC)
    paths = {horizon: f"{store}/trained_models/{horizon}-{trained_at:%Y%m%dT%H%M%S%f}" for horizon in fitted}
    for horizon, model in fitted.items():
        model.write().save(f"{paths[horizon]}/model")
        train = rows.where((F.col("horizon") == horizon) & (F.col("split") == "train"))
        train.groupBy("ticker").agg(F.max(F.struct("date", "seq")).alias("last")).write.parquet(f"{paths[horizon]}/trained_until")
    record_model_runs(spark, [(None, horizon, "random_forest", path, trained_at) for horizon, path in paths.items()], f"{store}/model_register")
    return paths


def current_models(spark: SparkSession, store: str) -> dict[str, str]:
    """Path of each horizon's current model; empty if the store has none."""
    if not path_exists(spark, f"{store}/model_register"):
        return {}
    newest = spark.read.parquet(f"{store}/model_register").groupBy("horizon").agg(F.max_by("path", "trained_at").alias("path"))
    return {row.horizon: row.path for row in newest.collect()}


def load_models(paths: dict[str, str]) -> dict[str, PipelineModel]:
    return {horizon: PipelineModel.load(f"{path}/model") for horizon, path in paths.items()}


def unscored_rows(features: DataFrame, log: DataFrame, trained_until: DataFrame, horizon: str) -> DataFrame:
    """Complete feature rows after each ticker's last trained row whose date is not in the prediction log yet."""
    label = F.col(label_name(HORIZONS[horizon])).cast("double").alias("actual")
    rows = features.dropna(subset=["date", *FEATURES]).select("ticker", "date", "seq", *[F.col(c).cast("double").alias(c) for c in FEATURES], label)
    new = rows.join(trained_until, "ticker", "left").where(F.col("last").isNull() | (F.struct("date", "seq") > F.col("last"))).drop("last")
    logged = log.where(F.col("horizon") == horizon).select("ticker", "date")
    return new.join(logged, ["ticker", "date"], "left_anti").withColumn("horizon", F.lit(horizon))


def run_score_new_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Score every feature row that is neither trained on nor logged yet, and append it to the prediction log.

    Uses the current models of ``store``; only a store without any trains them
    first.  Running it again scores nothing until new bars arrive.
    """
    store = output_dir(spark, "score_new_rows", store)
    clean = clean_daily_bars(spark, root, store)
    paths = current_models(spark, store)
    if not paths:
        paths = train_into(spark, write_snapshot(split_clean_bars(clean), f"{store}/split_rows"), store)
    features = series_features(clean, tuple(HORIZONS.values()))
    log = table(spark, root, "prediction_log", store)
    new = [unscored_rows(features, log, spark.read.parquet(f"{path}/trained_until"), horizon) for horizon, path in paths.items()]
    scored = models.score(load_models(paths), reduce(DataFrame.unionByName, new)).select("horizon", "ticker", "date", "seq", "pred", "actual")
    scored = write_snapshot(scored, f"{store}/scored_rows")
    now = _dt.datetime.now(UTC)
    entries = scored.drop("seq").withColumns({"run_id": F.lit(int(now.timestamp() * 1000)), "scored_at": F.lit(now)})
    append_load(entries.select(*log.columns), f"{store}/prediction_log_added")
    return scored


def _pooled_metrics(scored: DataFrame, prefix: str) -> DataFrame:
    found = scored.groupBy("horizon").agg(*metric_aggregates("pred", "label"))
    return found.select("horizon", *[F.col(name).alias(f"{prefix}_{name}") for name in ("mae", "rmse", "r2")])


def retrain(spark: SparkSession, clean: DataFrame, as_of: _dt.date, store: str) -> DataFrame:
    """Fit new models on the bars known by ``as_of`` and compare each with the one it replaces on the same test rows."""
    rows = write_snapshot(split_clean_bars(clean.where(F.col("date") <= F.lit(as_of))), f"{store}/split_rows")
    test = rows.where(F.col("split") == "test")
    before = load_models(current_models(spark, store))
    new = load_models(train_into(spark, rows, store))
    scored = write_snapshot(models.score(new, test), f"{store}/test_predictions")
    sizes = rows.groupBy("horizon").agg(F.count_if(F.col("split") == "train").alias("rows_train"), F.count_if(F.col("split") == "test").alias("rows_test"))
    out = sizes.join(_pooled_metrics(scored, "new"), "horizon", "left")
    if before:
        out = out.join(_pooled_metrics(models.score(before, test), "old"), "horizon", "left")
    else:
        out = out.withColumns({f"old_{name}": F.lit(None).cast("double") for name in ("mae", "rmse", "r2")})
    columns = ["horizon", "rows_train", "rows_test", "old_mae", "old_rmse", "old_r2", "new_mae", "new_rmse", "new_r2"]
    return write_snapshot(out.select(F.lit(as_of).alias("as_of"), *columns), f"{store}/retraining_reports")


def run_scheduled_retraining(spark: SparkSession, root: str, dates: Sequence[_dt.date] = RETRAINING_DATES, store: str | None = None) -> DataFrame:
    """Retrain at each date in turn; one row per date and horizon with the old and the new model's errors."""
    store = output_dir(spark, "scheduled_retraining", store)
    clean = clean_daily_bars(spark, root, store)
    return reduce(DataFrame.unionByName, [retrain(spark, clean, as_of, store) for as_of in dates])
