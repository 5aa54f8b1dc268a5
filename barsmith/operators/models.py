"""Pipeline models per horizon: fitting, scoring, importances and forecasts.

Models are pooled over tickers by default; filtering the rows to one ticker
gives a single-series model.  A model is a ``PipelineModel`` (feature
columns to prediction), saved and loaded with MLlib's own persistence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import clip
from barsmith.operators.evaluation import metric_aggregates
from barsmith.operators.pooled_forest import ForestRegressor
from barsmith.schemas import FEATURES, HORIZONS

# Forecast clip bounds per horizon.
CLIP_BOUNDS = {"short": (-0.5, 0.5), "long": (-1.0, 1.0)}


def forest_pipeline(
    features: Sequence[str] = FEATURES,
    num_trees: int = 100,
    seed: int = 42,
    max_depth: int = 5,
) -> Pipeline:
    """Random forest regressor on the feature columns; ``label`` is the target."""
    return Pipeline(stages=[ForestRegressor(inputCols=list(features), numTrees=num_trees, maxDepth=max_depth, seed=seed)])


def linear_pipeline(features: Sequence[str] = FEATURES) -> Pipeline:
    """Ordinary least squares with intercept, no penalty, unscaled coefficients."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    ols = LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="pred",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal", standardization=False,
    )
    return Pipeline(stages=[assembler, ols])


def fit_per_horizon(
    split_rows: DataFrame,
    pipeline_factory=forest_pipeline,
    horizons: Sequence[str] = tuple(HORIZONS),
) -> dict[str, PipelineModel]:
    """Fit one model per horizon on that horizon's ``train`` rows.

    ``split_rows`` should be a stored table, as a fit reads it up to three times.
    """
    train = split_rows.where(F.col("split") == "train")
    return {h: pipeline_factory().fit(train.where(F.col("horizon") == h)) for h in horizons}


def score(models: Mapping[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Predictions of each horizon's model on that horizon's rows (column ``pred``)."""
    scored = None
    for h, model in models.items():
        part = model.transform(rows.where(F.col("horizon") == h)).drop("features")
        scored = part if scored is None else scored.unionByName(part)
    return scored


def split_metrics(scored: DataFrame) -> DataFrame:
    """Train and test metrics per horizon, one row per horizon."""
    m = scored.groupBy("horizon").pivot("split", ["train", "test"]).agg(*metric_aggregates("pred", "label"))
    return m.select(
        "horizon",
        F.col("train_n").alias("rows_train"),
        F.col("test_n").alias("rows_test"),
        *[F.col(f"{s}_{k}") for s in ("train", "test") for k in ("mae", "rmse", "r2")],
    )


def feature_importance(spark: SparkSession, models: Mapping[str, PipelineModel], features: Sequence[str] = FEATURES) -> DataFrame:
    """Impurity importances per horizon, largest first (rank 1), ties in feature order.

    The values are the fitted forest's (at most one row per feature), so the
    driver builds this small table directly.
    """
    rows = []
    for h, model in models.items():
        imp = model.stages[-1].featureImportances.toArray().tolist()
        order = sorted(range(len(features)), key=lambda i: (-imp[i], i))
        rows.extend((h, features[i], float(imp[i]), rank + 1) for rank, i in enumerate(order))
    return spark.createDataFrame(rows, "horizon string, feature string, importance double, rank int")


def linear_terms(spark: SparkSession, models: Mapping[str, PipelineModel], features: Sequence[str] = FEATURES) -> DataFrame:
    """Intercept and coefficients of each horizon's linear model."""
    rows = []
    for h, model in models.items():
        lr = model.stages[-1]
        rows.append((h, "intercept", float(lr.intercept)))
        rows.extend((h, f, float(c)) for f, c in zip(features, lr.coefficients.toArray().tolist()))
    return spark.createDataFrame(rows, "horizon string, term string, coefficient double")


def latest_forecast(
    latest_rows: DataFrame,
    models: Mapping[str, PipelineModel],
    availability: DataFrame | None = None,
    horizons: Mapping[str, int] = HORIZONS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score each ticker's newest feature row with every horizon's model.

    The prediction is clipped per horizon; the target date is the feature date
    plus the horizon in calendar days.  ``availability`` (ticker, horizon,
    model_present) marks pairs without a model: their values are NULL and the
    note says so.
    """
    base = latest_rows.select(
        "ticker", F.col("date").alias("feature_date"), "close", *[F.col(c).cast("double").alias(c) for c in features]
    )
    parts = []
    for h, rows_ahead in horizons.items():
        rows = base.withColumn("horizon", F.lit(h))
        model = models.get(h)
        if model is None:
            rows = rows.withColumn("_raw", F.lit(None).cast("double"))
        else:
            complete = rows.dropna(subset=list(features))
            scored = model.transform(complete).select("ticker", F.col("pred").alias("_raw"))
            rows = rows.join(scored, "ticker", "left")
        lo, hi = CLIP_BOUNDS.get(h, (-1.0, 1.0))
        rows = rows.withColumn("_pred", clip("_raw", lo, hi)).withColumn(
            "predict_date", F.date_add("feature_date", rows_ahead)
        )
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if availability is not None:
        out = out.join(availability.select("ticker", "horizon", "model_present"), ["ticker", "horizon"], "left")
        present = F.coalesce(F.col("model_present"), F.lit(False))
    else:
        present = F.lit(True)
    pred = F.when(present, F.col("_pred"))
    return out.select(
        "ticker",
        "horizon",
        "feature_date",
        "predict_date",
        "close",
        pred.alias("pred_return"),
        (F.lit(100.0) * pred).alias("pct_return"),
        (F.col("close") * (F.lit(1.0) + pred)).alias("est_future_close"),
        F.when(present, F.lit("ok")).otherwise(F.lit("model not available")).alias("note"),
    )


def forecast_comparison(forecasts: DataFrame, horizons: Sequence[str] = ("short", "long")) -> DataFrame:
    """Both horizons side by side per ticker: return, percent, estimated close and change."""
    cols = [F.first("close").alias("close")]
    for h in horizons:
        sel = F.col("horizon") == h
        cols += [
            F.max(F.when(sel, F.col("pred_return"))).alias(f"{h}_return"),
            F.max(F.when(sel, F.col("pct_return"))).alias(f"{h}_pct"),
            F.max(F.when(sel, F.col("est_future_close"))).alias(f"{h}_est_close"),
        ]
    wide = forecasts.groupBy("ticker").agg(*cols)
    out = ["ticker", "close"]
    for h in horizons:
        out += [f"{h}_return", f"{h}_pct", f"{h}_est_close", (F.col(f"{h}_est_close") - F.col("close")).alias(f"{h}_change")]
    return wide.select(*out)
