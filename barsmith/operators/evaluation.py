"""Error metrics, naive baselines, summaries and chart tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.latest import latest_row

METRIC_NAMES = ("mae", "rmse", "r2")


def metric_aggregates(pred: Column | str, actual: Column | str, prefix: str = "") -> list[Column]:
    """``n``, MAE, RMSE and ``R^2 = 1 - SSE/SST`` as aggregate columns.

    When the actuals have no spread (SST = 0), R^2 is 1 for an exact fit and 0
    otherwise.  ``regr_r2`` is a squared correlation and is not used.
    """
    pred = F.col(pred) if isinstance(pred, str) else pred
    actual = F.col(actual) if isinstance(actual, str) else actual
    e = pred - actual
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(actual) * n
    r2 = F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - sse / sst)
    return [
        n.alias(f"{prefix}n"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
        r2.alias(f"{prefix}r2"),
    ]


def usable(predictions: DataFrame, pred: str = "pred", actual: str = "actual") -> DataFrame:
    return predictions.where(F.col(pred).isNotNull() & F.col(actual).isNotNull())


def regression_metrics(
    predictions: DataFrame,
    by: Sequence[str] = ("ticker", "horizon", "run_id"),
    pred: str = "pred",
    actual: str = "actual",
) -> DataFrame:
    """Per group: rows, MAE, RMSE and R^2 over rows with both values present."""
    return usable(predictions, pred, actual).groupBy(*by).agg(*metric_aggregates(pred, actual))


def baseline_forecast(horizon: Column | str = "horizon") -> Column:
    """Naive forecast: the previous row's return for the short horizon, 0 for the long one."""
    horizon = F.col(horizon) if isinstance(horizon, str) else horizon
    return F.when(horizon == "short", F.col("return_lag1")).otherwise(F.lit(0.0))


def baseline_metrics(split_rows: DataFrame, by: Sequence[str] = ("ticker", "horizon")) -> DataFrame:
    """Naive-forecast metrics on the test rows of a time-ordered split."""
    test = split_rows.where(F.col("split") == "test").withColumn("_baseline", baseline_forecast())
    m = test.groupBy(*by).agg(*metric_aggregates("_baseline", "label", "baseline_"))
    return m.withColumnRenamed("baseline_n", "rows_test")


def model_applies(model_runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (ticker, horizon) with ``model_present``: an own run or a pooled run (ticker NULL)."""
    own = model_runs.where(F.col("ticker").isNotNull()).select("ticker", "horizon").distinct().withColumn("_own", F.lit(True))
    pooled = model_runs.where(F.col("ticker").isNull()).select("horizon").distinct().withColumn("_pooled", F.lit(True))
    out = pairs.join(own, ["ticker", "horizon"], "left").join(pooled, "horizon", "left")
    present = F.coalesce(F.col("_own"), F.lit(False)) | F.coalesce(F.col("_pooled"), F.lit(False))
    return out.withColumn("model_present", present).drop("_own", "_pooled")


def latest_runs(predictions: DataFrame) -> DataFrame:
    """Per ticker and horizon, the run scored last (greatest scored_at, then run_id)."""
    order = [F.col("scored_at").desc(), F.col("run_id").desc()]
    return latest_row(predictions.select("ticker", "horizon", "run_id", "scored_at"), ("ticker", "horizon"), order).select(
        "ticker", "horizon", "run_id"
    )


def evaluation_summary(
    datasets: DataFrame,
    split_rows: DataFrame,
    predictions: DataFrame,
    model_runs: DataFrame,
) -> DataFrame:
    """Per ticker and horizon: dataset and test sizes, model presence, baseline and model metrics.

    ``datasets`` are the stacked labelled datasets (before NULL-dropping),
    ``split_rows`` the split training rows.  Model metrics come from the run
    scored last for the ticker and horizon; they are NULL without a model.
    """
    totals = datasets.groupBy("ticker", "horizon").agg(F.count(F.lit(1)).alias("rows_total"))
    base = baseline_metrics(split_rows)
    runs = latest_runs(predictions)
    run_rows = predictions.join(runs, ["ticker", "horizon", "run_id"], "left_semi")
    model = regression_metrics(run_rows, ("ticker", "horizon")).select(
        "ticker", "horizon",
        F.col("mae").alias("model_mae"), F.col("rmse").alias("model_rmse"), F.col("r2").alias("model_r2"),
    )
    out = model_applies(model_runs, totals).join(base, ["ticker", "horizon"], "left").join(model, ["ticker", "horizon"], "left")
    present = F.col("model_present")
    return out.select(
        "ticker",
        "horizon",
        "rows_total",
        F.coalesce("rows_test", F.lit(0).cast("bigint")).alias("rows_test"),
        "model_present",
        "baseline_mae",
        "baseline_rmse",
        "baseline_r2",
        *[F.when(present, F.col(f"model_{m}")).alias(f"model_{m}") for m in METRIC_NAMES],
    )


def residual_histogram(
    predictions: DataFrame,
    by: Sequence[str] = ("ticker", "horizon", "run_id"),
    bins: int = 40,
) -> DataFrame:
    """Equal-width histogram of ``pred - actual`` per group, every bin present.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)`` with the maximum in the last bin;
    a constant residual widens the range by 0.5 each side.  Per-group counts are
    at most ``bins`` entries, so they are gathered into a map and expanded to
    all bins without a join against a bin table.
    """
    by = list(by)
    r = usable(predictions).select(*by, (F.col("pred") - F.col("actual")).alias("_r"))
    ranges = r.groupBy(*by).agg(F.min("_r").alias("_lo0"), F.max("_r").alias("_hi0"))
    ranges = ranges.select(
        *by,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = r.join(ranges, by).withColumn(
        "bin", F.least(F.floor((F.col("_r") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_count"))
    per_group = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("bin", "_count"))).alias("_counts"))
    full = ranges.join(per_group, by).withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return full.select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce(F.element_at("_counts", F.col("bin")), F.lit(0).cast("bigint")).alias("count"),
    )


def prediction_scatter(predictions: DataFrame, by: Sequence[str] = ("ticker", "horizon", "run_id")) -> DataFrame:
    """Per group: rows, a shared axis range for actual against predicted, and MAE."""
    return usable(predictions).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.least(F.min("actual"), F.min("pred")).alias("axis_min"),
        F.greatest(F.max("actual"), F.max("pred")).alias("axis_max"),
        F.avg(F.abs(F.col("pred") - F.col("actual"))).alias("mae"),
    )


def align_baseline(predictions: DataFrame, dataset_short: DataFrame) -> DataFrame:
    """Each usable prediction with its naive baseline.

    Short horizon: ``return_lag1`` of the short-dataset row of the same ticker
    and date (the largest ``seq`` if several), 0 when none.  Long horizon: 0.
    """
    lag1 = latest_row(dataset_short.select("ticker", "date", "seq", "return_lag1"), ("ticker", "date"), [F.col("seq").desc()])
    p = usable(predictions).alias("p")
    d = lag1.alias("d")
    cond = (
        (F.col("p.ticker") == F.col("d.ticker"))
        & (F.col("p.date") == F.col("d.date"))
        & (F.col("p.horizon") == F.lit("short"))
    )
    joined = p.join(d, cond, "left")
    baseline = F.when(F.col("p.horizon") == "short", F.coalesce(F.col("d.return_lag1"), F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select(
        F.col("p.ticker").alias("ticker"),
        F.col("p.horizon").alias("horizon"),
        F.col("p.date").alias("date"),
        F.col("p.run_id").alias("run_id"),
        F.col("p.pred").alias("pred"),
        F.col("p.actual").alias("actual"),
        baseline.alias("baseline"),
    )
