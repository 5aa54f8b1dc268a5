"""A model of its own for every ticker."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.datasets import min_rows_gate
from barsmith.operators.evaluation import METRIC_NAMES, baseline_forecast, metric_aggregates
from barsmith.operators.forests import fit_forests, predict_forests
from barsmith.plans.common import UTC, clean_daily_bars, output_dir, split_clean_bars, table, tickers_of
from barsmith.schemas import HORIZONS
from barsmith.sources.tables import append, write_snapshot


def save_per_ticker(forests: DataFrame, store: str) -> DataFrame:
    """Write each ticker's forests to folders of their own, record them in the store's model runs, and read them back."""
    trained_at = _dt.datetime.now(UTC)
    path = f"{store}/ticker_models/{trained_at:%Y%m%dT%H%M%S%f}"
    forests.repartition("horizon", "ticker").write.partitionBy("horizon", "ticker").parquet(path)
    saved = forests.sparkSession.read.schema(forests.schema).parquet(path)
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    runs = saved.select("ticker", "horizon", F.lit("random_forest").alias("algorithm"), folder.alias("path"), F.lit(trained_at).alias("trained_at"))
    append(runs, f"{store}/model_runs")
    return saved


def run_train_per_ticker(spark: SparkSession, root: str, trees: int = 100, store: str | None = None) -> DataFrame:
    """Train each ticker's short and long model on its own history; compare both with the naive baseline.

    Tickers with too little history are reported as ``skipped``.  The models
    and the scored test rows are written.
    """
    store = output_dir(spark, "train_per_ticker", store)
    clean = clean_daily_bars(spark, root, store)
    rows = write_snapshot(split_clean_bars(clean), f"{store}/split_rows")
    # The feature table has one row per clean bar, so the clean bars stand for both in the gate.
    tickers = tickers_of(table(spark, root, "daily_bars", store))
    gate = write_snapshot(min_rows_gate(clean, clean, rows.where("horizon = 'long'"), tickers=tickers), f"{store}/size_gate")
    used = rows.join(gate.where("passed").select("ticker"), "ticker", "left_semi")
    forests = fit_forests(used.where("split = 'train'"), lambda part, name: write_snapshot(part, f"{store}/{name}"), trees=trees)
    scored = predict_forests(save_per_ticker(forests, store), used.where("split = 'test'"))
    scored = write_snapshot(scored, f"{store}/test_predictions").withColumn("_baseline", baseline_forecast())
    metrics = scored.groupBy("ticker", "horizon").agg(*metric_aggregates("_baseline", "label", "baseline_"), *metric_aggregates("pred", "label", "model_"))
    sizes = rows.groupBy("ticker", "horizon").agg(*[F.count_if(F.col("split") == part).alias(f"rows_{part}") for part in ("train", "test")])
    pairs = gate.select("ticker", F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon"), F.when(F.col("passed"), "trained").otherwise("skipped").alias("status"))
    return pairs.join(sizes, ["ticker", "horizon"], "left").join(metrics, ["ticker", "horizon"], "left").select(
        "ticker", "horizon", "status",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("rows_train", "rows_test")],
        *[f"{kind}_{name}" for kind in ("baseline", "model") for name in METRIC_NAMES],
    )
