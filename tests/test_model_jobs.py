"""Model jobs on the smallest tables: metrics finite and consistent, importances
summing to one, forecasts priced from the clipped return."""

from __future__ import annotations

import math

import pytest

from barsmith.plans import models
from barsmith.plans.common import split_rows


def _consistent(mae, rmse, r2):
    return all(math.isfinite(v) for v in (mae, rmse, r2)) and rmse >= mae >= 0 and r2 <= 1


def test_train_forest_metrics(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = {r.horizon: r for r in models.run_train_forest(spark, root, num_trees=10).collect()}
    assert set(rows) == {"short", "long"}
    sizes = {r.horizon: r["count"] for r in split_rows(spark, root).groupBy("horizon", "split").count().where("split = 'train'").collect()}
    for h, r in rows.items():
        assert r.rows_train == sizes[h]
        assert _consistent(r.train_mae, r.train_rmse, r.train_r2)
        assert _consistent(r.test_mae, r.test_rmse, r.test_r2)


def test_train_evaluate_summary(spark, data_dir):
    out = models.run_train_evaluate(spark, f"{data_dir}/sf0.001", num_trees=10).collect()
    assert {r.horizon for r in out} == {"short", "long"}
    for r in out:
        assert r.model_present and r.rows_total >= r.rows_test > 0
        assert _consistent(r.model_mae, r.model_rmse, r.model_r2)


def test_feature_importances_and_forecasts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    imps = models.run_feature_importance(spark, root).collect()
    for h in ("short", "long"):
        mine = sorted((r for r in imps if r.horizon == h), key=lambda r: r.rank)
        assert sum(r.importance for r in mine) == pytest.approx(1.0)
        assert [r.importance for r in mine] == sorted((r.importance for r in mine), reverse=True)
    for r in models.run_latest_forecast(spark, root).collect():
        if r.pred_return is None:
            assert r.note == "model not available"
            continue
        bound = 0.5 if r.horizon == "short" else 1.0
        assert -bound <= r.pred_return <= bound
        assert r.est_future_close == pytest.approx(r.close * (1 + r.pred_return))
        assert r.pct_return == pytest.approx(100 * r.pred_return)


def test_holdout_has_each_test_row_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = models.run_predict_holdout(spark, root).collect()
    wanted = {(r.horizon, r.seq): r.label for r in split_rows(spark, root).where("split = 'test'").collect()}
    assert len(found) == len(wanted) and {(r.horizon, r.seq): r.actual for r in found} == wanted
    assert all(math.isfinite(r.pred) for r in found)
