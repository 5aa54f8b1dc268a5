"""A year's forecasts use only labels known before it, and later bars leave its row alone."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from barsmith.plans import backtest
from barsmith.plans.common import clean_daily_bars
from barsmith.schemas import HORIZONS


def test_labels_are_dated_by_the_later_close(spark, data_dir):
    clean = clean_daily_bars(spark, f"{data_dir}/odd")
    bars = clean.select("ticker", "date", "seq").toPandas().sort_values(["ticker", "date", "seq"])
    wanted = {}
    for horizon, ahead in HORIZONS.items():
        later = bars.groupby("ticker").date.shift(-ahead)
        wanted |= {(horizon, t, d, s): known for t, d, s, known in zip(bars.ticker, bars.date, bars.seq, later)}
    rows = backtest.dated_training_rows(clean).toPandas()
    assert len(rows)
    for r in rows.itertuples():
        assert r.label_date == wanted[r.horizon, r.ticker, r.date, r.seq]


def test_years_are_scored_by_what_was_known(spark, data_dir, monkeypatch):
    root, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="barsmith-store-")
    report = backtest.run_walk_forward_backtest(spark, root, store=store, num_trees=3).toPandas().set_index(["horizon", "year"])
    rows = backtest.dated_training_rows(clean_daily_bars(spark, root)).toPandas()
    dates, known = pd.to_datetime(rows.date).dt.year, pd.to_datetime(rows.label_date).dt.year
    sizes = {}
    for horizon in HORIZONS:
        for year in set(dates):
            test, train = ((rows.horizon == horizon) & (years == year) if years is dates else (rows.horizon == horizon) & (years < year) for years in (dates, known))
            if test.any() and train.any():
                sizes[horizon, year] = (train.sum(), test.sum())
    assert sizes and {k: (r.rows_train, r.rows_test) for k, r in report.iterrows()} == sizes
    assert (report.model_rmse >= report.model_mae).all() and (report.model_r2 <= 1).all()
    first = min(year for _, year in sizes)
    last_label = rows[dates == first].label_date.max()
    clean = clean_daily_bars
    monkeypatch.setattr(backtest, "clean_daily_bars", lambda *args: clean(*args).where(F.col("date") <= F.lit(last_label)))
    early = backtest.run_walk_forward_backtest(spark, root, num_trees=3).toPandas().set_index(["horizon", "year"])
    for key in (k for k in sizes if k[1] == first):
        pd.testing.assert_series_equal(early.loc[key], report.loc[key], rtol=1e-9)
