"""Model fitting, persistence and scoring on rows built here.

Feature values and labels are random numbers made up for the tests, with a
planted linear signal.
"""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barsmith.operators import models
from barsmith.schemas import FEATURES


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 600
    x = rng.normal(size=(n, len(FEATURES)))
    coef = np.arange(1, len(FEATURES) + 1) / 10.0
    y = 0.3 + x @ coef + rng.normal(scale=0.01, size=n)
    rows = [
        ("AAA", h, "train" if i < 480 else "test", *map(float, x[i]), float(y[i]))
        for h in ("short", "long")
        for i in range(n)
    ]
    schema = "ticker string, horizon string, split string, " + ", ".join(f"{f} double" for f in FEATURES) + ", label double"
    return spark.createDataFrame(rows, schema), x, y


def test_linear_matches_least_squares(spark, planted):
    df, x, y = planted
    fitted = models.fit_per_horizon(df, models.linear_pipeline)
    terms = {(r.horizon, r.term): r.coefficient for r in models.linear_terms(spark, fitted).collect()}
    design = np.column_stack([np.ones(480), x[:480]])
    want, *_ = np.linalg.lstsq(design, y[:480], rcond=None)
    assert terms[("short", "intercept")] == pytest.approx(want[0], abs=1e-8)
    for f, w in zip(FEATURES, want[1:]):
        assert terms[("short", f)] == pytest.approx(w, abs=1e-8)


def test_forest_scores_finite_round_trips_and_finds_signal(spark, planted):
    df, _, _ = planted
    fitted = models.fit_per_horizon(df, lambda: models.forest_pipeline(num_trees=20, max_depth=6))
    imps = models.feature_importance(spark, fitted).collect()
    for h in ("short", "long"):
        assert sum(r.importance for r in imps if r.horizon == h) == pytest.approx(1.0)
    ranked = [r.feature for r in sorted(imps, key=lambda r: r.rank) if r.horizon == "short"]
    assert ranked[0] == FEATURES[-1]
    scored = models.score(fitted, df)
    assert all(math.isfinite(r.pred) for r in scored.select("pred").collect())
    metrics = {r.horizon: r for r in models.split_metrics(scored).collect()}
    assert metrics["short"].rows_train == 480 and metrics["short"].rows_test == 120
    assert metrics["short"].test_r2 > 0.5

    path = tempfile.mkdtemp(prefix="barsmith-test-") + "/forest_short"
    fitted["short"].write().save(path)
    loaded = PipelineModel.load(path)
    short = df.where(F.col("horizon") == "short")
    before = sorted(r.pred for r in fitted["short"].transform(short).select("pred").collect())
    after = sorted(r.pred for r in loaded.transform(short).select("pred").collect())
    assert before == after


def test_latest_forecast_clips_and_prices(spark, planted):
    df, _, _ = planted
    fitted = models.fit_per_horizon(df, models.linear_pipeline)
    big = {f: 100.0 for f in FEATURES}
    latest = spark.createDataFrame(
        [("AAA", "2024-06-03", 200.0, *big.values())],
        "ticker string, date string, close double, " + ", ".join(f"{f} double" for f in FEATURES),
    ).withColumn("date", F.to_date("date"))
    out = {r.horizon: r for r in models.latest_forecast(latest, fitted).collect()}
    assert out["short"].pred_return == pytest.approx(0.5)
    assert out["short"].pct_return == pytest.approx(50.0)
    assert out["short"].est_future_close == pytest.approx(300.0)
    assert out["long"].pred_return == pytest.approx(1.0)
    assert str(out["short"].predict_date) == "2024-06-04"


def test_forest_is_the_same_however_its_rows_are_spread(spark, planted):
    df, _, _ = planted
    short = df.where("horizon = 'short'")
    one, other = (models.forest_pipeline(num_trees=5, max_depth=3).fit(rows) for rows in (short.coalesce(1), short.repartition(7, "label")))
    assert one.stages[-1].featureImportances == other.stages[-1].featureImportances
    found = [sorted(r.pred for r in model.transform(short).select("pred").collect()) for model in (one, other)]
    assert found[0] == found[1]
