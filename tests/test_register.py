"""Saved models: scoring never fits again, and retraining sees only bars known at its date."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from barsmith.operators import models
from barsmith.plans import register
from barsmith.plans.common import split_clean_bars, clean_daily_bars, table


def test_scoring_uses_saved_models_and_repeats_nothing(spark, data_dir, monkeypatch):
    root, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="barsmith-store-")
    clean = clean_daily_bars(spark, root)
    split = split_clean_bars(clean).persist()
    register.train_into(spark, split, store, num_trees=3)

    def no_fit(*_, **__):
        raise AssertionError("scoring must not fit")

    monkeypatch.setattr(models, "fit_per_horizon", no_fit)
    scored = register.run_score_new_rows(spark, root, store).toPandas()
    assert len(scored) and scored.pred.map(math.isfinite).all() and scored.actual.isna().any()
    trained = {(r.horizon, r.seq) for r in split.where("split = 'train'").collect()}
    logged = {(r.ticker, r.horizon, r.date) for r in table(spark, root, "prediction_log").collect()}
    assert not trained & set(zip(scored.horizon, scored.seq, strict=True))
    assert not logged & set(zip(scored.ticker, scored.horizon, scored.date, strict=True))
    tests = {(r.horizon, r.seq) for r in split.where("split = 'test'").collect() if (r.ticker, r.horizon, r.date) not in logged}
    assert tests <= set(zip(scored.horizon, scored.seq, strict=True))
    assert register.run_score_new_rows(spark, root, store).count() == 0


def test_retraining_compares_with_the_saved_model(spark, data_dir, monkeypatch):
    root, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="barsmith-store-")
    forest = models.forest_pipeline
    monkeypatch.setattr(models, "forest_pipeline", lambda **_: forest(num_trees=3))
    last = table(spark, root, "daily_bars").agg(F.max("date")).first()[0]
    first = last - dt.timedelta(days=90)
    clean = clean_daily_bars(spark, root)
    one = register.retrain(spark, clean, first, store).orderBy("horizon").collect()
    saved = register.current_models(spark, store)
    two = register.retrain(spark, clean, last, store).orderBy("horizon").collect()
    assert all(r.old_mae is None and r.new_rmse >= r.new_mae >= 0 and r.new_r2 <= 1 for r in one)
    assert all(r.old_rmse >= r.old_mae >= 0 for r in two) and set(saved.values()).isdisjoint(register.current_models(spark, store).values())
    known = register.retrain(spark, clean.where(F.col("date") <= F.lit(first)), first, tempfile.mkdtemp(prefix="barsmith-store-"))
    assert known.orderBy("horizon").collect() == one


def test_retraining_scores_each_model_once(spark, data_dir, monkeypatch):
    store, forest, score, scored = tempfile.mkdtemp(prefix="barsmith-store-"), models.forest_pipeline, models.score, []
    monkeypatch.setattr(models, "forest_pipeline", lambda **_: forest(num_trees=3))
    monkeypatch.setattr(models, "score", lambda by, rows: scored.append(by) or score(by, rows))
    clean = clean_daily_bars(spark, f"{data_dir}/sf0.001")
    last = clean.agg(F.max("date")).first()[0]
    register.retrain(spark, clean, last, store)
    assert len(scored) == 1
    register.retrain(spark, clean, last, store)
    assert len(scored) == 3
