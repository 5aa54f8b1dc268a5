"""Data and model health: quality and performance scores, staleness, alerts,
metric history and reports, and the run history of refresh jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import clip, nan_to_null, whole_days_since_date, whole_days_since_ts

HEALTH_ALERT = "struct<severity:string,message:string>"


def feature_quality_score(features: DataFrame, as_of: _dt.datetime, tickers: DataFrame | None = None) -> DataFrame:
    """Per ticker: ``0.7 x completeness% + recency``.

    Completeness is the share of rows with ``return_lag1``; recency is 30 points
    up to one day old, then 5 fewer per day, never below 0.  A ticker without
    feature rows scores 0 with NULLs elsewhere.
    """
    now = F.lit(as_of)
    per = features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("return_lag1").alias("_complete"),
        F.max("date").alias("latest_date"),
    )
    if tickers is not None:
        per = tickers.join(per, "ticker", "left")
    age = whole_days_since_date("latest_date", now)
    completeness = F.lit(100.0) * F.col("_complete") / F.col("total_rows")
    recency = F.when(F.col("age_days") <= 1, F.lit(30.0)).otherwise(F.greatest(F.lit(0.0), F.lit(30.0) - F.lit(5.0) * F.col("age_days")))
    out = per.withColumn("completeness", completeness).withColumn("age_days", age)
    score = F.coalesce(F.lit(0.7) * F.col("completeness") + recency, F.lit(0.0))
    return out.select("ticker", "total_rows", "completeness", "latest_date", "age_days", score.alias("score"))


def performance_score(short_r2: DataFrame, r2_col: str = "r2") -> DataFrame:
    """Score ``(R^2 + 1) x 50`` clipped to [0, 100]; level excellent above 0.3, good above 0, else poor.

    A fixed threshold, not a drift test.  Without an R^2 the score is 0 and the
    level NULL.
    """
    r2 = F.col(r2_col)
    level = F.when(r2 > 0.3, "excellent").when(r2 > 0, "good").when(r2.isNotNull(), "poor")
    score = F.coalesce(clip((r2 + F.lit(1.0)) * F.lit(50.0), 0.0, 100.0), F.lit(0.0))
    return short_r2.select("ticker", r2.alias("r2"), score.alias("score"), level.alias("level"))


def newest_models(model_runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (ticker, horizon) with the newest applicable ``trained_at``: own or pooled run."""
    own = model_runs.where(F.col("ticker").isNotNull()).groupBy("ticker", "horizon").agg(F.max("trained_at").alias("_own"))
    pooled = model_runs.where(F.col("ticker").isNull()).groupBy("horizon").agg(F.max("trained_at").alias("_pooled"))
    out = pairs.join(own, ["ticker", "horizon"], "left").join(pooled, "horizon", "left")
    return out.withColumn("trained_at", F.greatest("_own", "_pooled")).drop("_own", "_pooled")


def ticker_horizons(tickers: DataFrame, horizons: Sequence[str] = ("short", "long")) -> DataFrame:
    """Each ticker once per horizon (an explode, not a join)."""
    return tickers.select("ticker", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))


def model_staleness(model_runs: DataFrame, tickers: DataFrame, as_of: _dt.datetime, threshold_days: int = 7) -> DataFrame:
    """Per ticker and horizon: age in whole days of the newest applicable model and whether it is stale."""
    pairs = newest_models(model_runs, ticker_horizons(tickers))
    age = whole_days_since_ts("trained_at", F.lit(as_of))
    return pairs.select(
        "ticker",
        "horizon",
        "trained_at",
        age.alias("age_days"),
        (age > threshold_days).alias("stale"),
        F.col("trained_at").isNull().alias("missing"),
    )


def health_check(
    quality: DataFrame,
    performance: DataFrame,
    staleness: DataFrame,
    as_of: _dt.datetime,
    model_threshold_days: int = 7,
    stale_feature_days: int = 1,
    min_performance: float = 20.0,
    min_quality: float = 50.0,
) -> DataFrame:
    """Per ticker health report with the alerts that fire, sorted by severity then message.

    A missing short model is a critical alert.
    """
    short = staleness.where(F.col("horizon") == "short").select("ticker", F.col("age_days").alias("_model_age"), F.col("missing").alias("_missing"))
    q = quality.select("ticker", F.col("score").alias("data_quality_score"), F.col("age_days").alias("_feature_age"))
    p = performance.select("ticker", F.col("score").alias("performance_score"))
    out = q.join(p, "ticker", "left").join(short, "ticker", "left")
    missing = F.coalesce(F.col("_missing"), F.lit(True))
    features_stale = F.col("_feature_age").isNull() | (F.col("_feature_age") > stale_feature_days)
    model_stale = ~missing & (F.col("_model_age") > model_threshold_days)

    def alert(cond, severity, message):
        return F.when(cond, F.struct(F.lit(severity).alias("severity"), F.lit(message).alias("message")))

    alerts = F.array_sort(
        F.array_compact(
            F.array(
                alert(missing, "critical", "model_missing"),
                alert(model_stale, "warning", "model_stale"),
                alert(features_stale, "warning", "features_stale"),
                alert(F.col("performance_score") < min_performance, "critical", "performance_degraded"),
                alert(F.col("data_quality_score") < min_quality, "warning", "low_data_quality"),
            )
        )
    )
    return out.select(
        "ticker",
        F.lit(as_of).alias("timestamp"),
        (~missing & (F.col("_model_age") <= model_threshold_days)).alias("models_available"),
        features_stale.alias("features_stale"),
        "data_quality_score",
        "performance_score",
        alerts.alias("alerts"),
    )


def health_alerts(report: DataFrame) -> DataFrame:
    """One row per ticker and fired alert."""
    return report.select("ticker", F.explode("alerts").alias("_a")).select("ticker", "_a.severity", "_a.message")


def health_metric_points(report: DataFrame) -> DataFrame:
    """The report's two scores as tagged metric points."""
    pts = report.select(
        "timestamp",
        F.explode(
            F.array(
                F.struct(F.lit("data_quality_score").alias("name"), F.col("data_quality_score").alias("value")),
                F.struct(F.lit("performance_score").alias("name"), F.col("performance_score").alias("value")),
            )
        ).alias("_p"),
        "ticker",
    )
    return pts.select("timestamp", "_p.name", "_p.value", F.create_map(F.lit("ticker"), F.col("ticker")).alias("tags"))


def metric_history(points: DataFrame, name: str, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Points of metric ``name`` strictly newer than ``as_of - days``; later points are kept too."""
    since = F.lit(as_of - _dt.timedelta(days=days))
    return points.where((F.col("name") == name) & (F.col("timestamp") > since))


def metric_report(points: DataFrame, as_of: _dt.datetime, days: int = 30) -> DataFrame:
    """Per metric over the window: latest, min, max, mean, sample std and trend.

    NaN values are ignored.  Trend is ``up`` when the latest value exceeds the
    first, else ``down`` (ties too).
    """
    since = F.lit(as_of - _dt.timedelta(days=days))
    p = points.where(F.col("timestamp") > since).withColumn("value", nan_to_null("value")).where(F.col("value").isNotNull())
    agg = p.groupBy("name").agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("value", "timestamp").alias("latest"),
        F.min_by("value", "timestamp").alias("_first"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    trend = F.when(F.col("latest") > F.col("_first"), "up").otherwise("down")
    return agg.select("name", "points", "latest", "min", "max", "mean", "std", trend.alias("trend"))


def run_history(stage_log: DataFrame, run_results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs (greatest run id; ids start with the start time), ranked 1..n.

    Status is ``unknown`` and duration 0 for a run without a result row.
    """
    stages = stage_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("stages"))
    runs = stage_log.select("run_id").unionByName(run_results.select("run_id")).distinct()
    info = run_results.select("run_id", "status", "total_duration_seconds", "timestamp")
    joined = runs.join(stages, "run_id", "left").join(info, "run_id", "left")
    rows = joined.select(
        "run_id",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        F.coalesce("total_duration_seconds", F.lit(0.0)).alias("duration_seconds"),
        F.coalesce("stages", F.lit(0).cast("bigint")).alias("stages"),
        "timestamp",
    )
    # Global top-n: each task keeps its n newest, then a single n-row merge.
    top = rows.orderBy(F.col("run_id").desc()).limit(n)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(*rows.columns)), asc=False).alias("_runs"))
    return ranked.select(F.posexplode("_runs").alias("_pos", "_r")).select(
        (F.col("_pos") + 1).alias("rank"), "_r.run_id", "_r.status", "_r.duration_seconds", "_r.stages", "_r.timestamp"
    )


def settled_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions of each series' newest run, with returns that have become known since.

    ``labels`` has ``ticker``, ``horizon``, ``date``, ``seq`` and ``label``.  A
    missing ``actual`` takes the label of its date (of repeated dates, the row
    stored last); a recorded one stays.  Rows that still lack either value are
    left out, NaN counting as missing.
    """
    series = ["ticker", "horizon"]
    newest = predictions.groupBy(*series).agg(F.max(F.struct("scored_at", "run_id")).getField("run_id").alias("run_id"))
    rows = predictions.join(newest, [*series, "run_id"]).select(*series, "run_id", "date", nan_to_null("pred").alias("pred"), nan_to_null("actual").alias("actual"))
    known = labels.groupBy(*series, "date").agg(F.max_by("label", "seq").alias("label"))
    settled = rows.join(known, [*series, "date"], "left").withColumn("actual", F.coalesce("actual", "label")).drop("label")
    return settled.dropna(subset=["pred", "actual"])


def error_by_month(settled: DataFrame) -> DataFrame:
    """Mean absolute error of each month against that of all months before it.

    A series has one row per month by the time the running sums are taken, so
    their window stays small however many predictions there are.
    """
    series = ["ticker", "horizon", "run_id"]
    month = F.trunc("date", "month").alias("month")
    monthly = settled.groupBy(*series, month).agg(F.count("*").alias("n"), F.sum(F.abs(F.col("pred") - F.col("actual"))).alias("_error"))
    before = Window.partitionBy(*series).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    out = monthly.withColumn("mae", F.col("_error") / F.col("n")).withColumn("prior_mae", F.sum("_error").over(before) / F.sum("n").over(before))
    ratio = F.when(F.col("prior_mae") != 0, F.col("mae") / F.col("prior_mae"))
    return out.select("ticker", "horizon", "month", "run_id", "n", "mae", "prior_mae", ratio.alias("ratio"))


VALUE_ROWS = 1 << 16
"""Rows whose values one task counts; most values are different, so it holds nearly all of them."""


def feature_values(train: DataFrame, recent: DataFrame, features: Sequence[str], rows: int) -> DataFrame:
    """How often each value of a feature occurs in a ticker's training rows and in its recent rows.

    ``rows`` is about how many there are in all.  They are dealt out evenly
    before they are counted, so a task needs the same memory for any table.
    """
    both = train.withColumn("_recent", F.lit(0)).unionByName(recent.withColumn("_recent", F.lit(1))).repartition(rows // VALUE_ROWS + 1)
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    counts = [F.count_if(F.col("_recent") == i).alias(name) for i, name in enumerate(("rows_train", "rows_recent"))]
    return both.select("ticker", "_recent", pairs).groupBy("ticker", "feature", "value").agg(*counts)


def in_ranges(values: DataFrame) -> DataFrame:
    """Number the ranges of values that the table is dealt into; to be written before ``feature_drift`` reads it."""
    return values.repartitionByRange("ticker", "feature", "value").withColumn("range", F.spark_partition_id())


def feature_drift(ranges: DataFrame) -> DataFrame:
    """Largest distance between the distributions of training and recent values, for each ticker and feature.

    Running counts are taken within each range and start from the counts of the
    ranges before it, so no task holds all values of a long series.
    """
    series, kinds = ["ticker", "feature"], ("train", "recent")
    sums = [F.sum(F.col("value") * F.col(f"rows_{k}")).alias(f"sum_{k}") for k in kinds]
    parts = ranges.groupBy(*series, "range").agg(*[F.sum(f"rows_{k}").alias(f"n_{k}") for k in kinds], *sums)
    whole, before = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *series, "range",
        *[F.coalesce(F.sum(f"n_{k}").over(before), F.lit(0)).alias(f"start_{k}") for k in kinds],
        *[F.sum(f"n_{k}").over(whole).alias(f"all_{k}") for k in kinds],
        *[F.sum(f"sum_{k}").over(whole).alias(f"total_{k}") for k in kinds],
    ).where("all_train > 0 AND all_recent > 0")
    so_far = Window.partitionBy(*series, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranges.select(*series, "range", *[F.sum(f"rows_{k}").over(so_far).alias(f"run_{k}") for k in kinds])
    share = {k: (F.col(f"start_{k}") + F.col(f"run_{k}")) / F.col(f"all_{k}") for k in kinds}
    return running.join(starts, [*series, "range"]).groupBy(*series).agg(
        *[F.max(f"all_{k}").alias(f"rows_{k}") for k in kinds],
        *[(F.max(f"total_{k}") / F.max(f"all_{k}")).alias(f"mean_{k}") for k in kinds],
        F.max(F.abs(share["train"] - share["recent"])).alias("drift"),
    )
