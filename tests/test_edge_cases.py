"""Hand-computed cases for single operators, on small rows built here.

Prices, dates and tickers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsmith.operators import cleaning, evaluation, features, merging, monitoring, quality, rollup
from barsmith.schemas import DAILY_BARS, INTRADAY_BARS, METRIC_POINTS, MODEL_RUNS

UTC = dt.timezone.utc
D = dt.date
T0 = dt.datetime(2024, 1, 2, 14, 0, tzinfo=UTC)


def daily(spark, rows):
    """rows: (ticker, date, close) or full bar tuples; seq follows list order."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            t, d, c = r
            r = (t, d, c, c, c, c, None, 100)
        full.append((*r, i + 1))
    return spark.createDataFrame(full, DAILY_BARS)


def intraday(spark, rows):
    """rows: (ticker, ts, open, close, volume); seq follows list order."""
    full = [(t, ts, "60m", o, None, None, c, None, v, i + 1) for i, (t, ts, o, c, v) in enumerate(rows)]
    return spark.createDataFrame(full, INTRADAY_BARS)


def series(spark, closes, ticker="AAA"):
    start = D(2024, 1, 1)
    return daily(spark, [(ticker, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)])


def by_date(df, col):
    return [r[col] for r in df.orderBy("date", "seq").collect()]


def test_rollup_first_open_last_close_zero_volume(spark):
    bars = intraday(
        spark,
        [("AAA", T0, None, 10.0, None), ("AAA", T0 + dt.timedelta(hours=1), 10.0, 12.0, None),
         ("AAA", T0 + dt.timedelta(hours=2), 11.0, None, None)],
    )
    (row,) = rollup.ohlcv_rollup(bars).collect()
    assert (row.open, row.close, row.volume) == (10.0, 12.0, 0)


def test_clean_daily_fills_adjusted_close_and_drops_missing_close(spark):
    bars = daily(spark, [("AAA", D(2024, 1, 2), 5.0, 5.0, 5.0, 5.0, None, 1), ("AAA", D(2024, 1, 3), 5.0, 5.0, 5.0, None, None, 1)])
    rows = cleaning.clean_daily(bars).collect()
    assert [(r.close, r.adj_close) for r in rows] == [(5.0, 5.0)]


def test_first_arrival_versus_last_arrival(spark):
    hourly = intraday(spark, [("AAA", T0, 1.0, None, 1), ("AAA", T0, 1.0, 7.0, 1)])
    assert cleaning.clean_hourly(hourly).count() == 0
    bars = daily(spark, [("AAA", D(2024, 1, 2), None), ("AAA", D(2024, 1, 2), 7.0)])
    assert [r.close for r in cleaning.dedupe_keep_last(bars).collect()] == [7.0]


def test_insert_if_absent_never_updates_and_first_arrival_wins(spark):
    stored = daily(spark, [("AAA", D(2024, 1, 2), 1.0)])
    batch = daily(spark, [("AAA", D(2024, 1, 2), 2.0), ("AAA", D(2024, 1, 3), 3.0), ("AAA", D(2024, 1, 3), 4.0)])
    merged = merging.insert_if_absent(stored, batch)
    assert sorted(r.close for r in merged.collect()) == [1.0, 3.0]
    again = merging.insert_if_absent(merged, batch)
    assert again.count() == merged.count()


def test_bars_after_last_daily(spark):
    stored = daily(spark, [("AAA", D(2024, 1, 3), 1.0)])
    days = [dt.datetime(2024, 1, d, 15, tzinfo=UTC) for d in (2, 3, 4)]
    bars = intraday(spark, [("AAA", t, 1.0, 1.0, 1) for t in days] + [("BBB", t, 1.0, 1.0, 1) for t in days])
    rows = merging.bars_after_last_daily(bars, stored).collect()
    got = sorted((r.ticker, r.ts.astimezone(UTC).day) for r in rows)
    assert got == [("AAA", 4), ("BBB", 2), ("BBB", 3), ("BBB", 4)]


def test_one_key_three_times_counts_two_surplus_rows_and_one_key(spark):
    bars = intraday(spark, [("AAA", T0, 1.0, 1.0, 1)] * 3)
    (profile,) = quality.profile_bars(bars).collect()
    assert profile.surplus_ts == 2
    checks = {r.name: r.value for r in quality.run_checks(bars, quality.intraday_checks(T0 + dt.timedelta(days=1))).collect()}
    assert checks["hourly_duplicate_keys"] == 1


def test_future_timestamps_allow_five_minutes(spark):
    as_of = T0
    bars = intraday(spark, [("AAA", as_of + dt.timedelta(minutes=5), 1.0, 1.0, 1),
                            ("AAA", as_of + dt.timedelta(minutes=5, seconds=1), 1.0, 1.0, 1)])
    checks = {r.name: r.value for r in quality.run_checks(bars, quality.intraday_checks(as_of)).collect()}
    assert checks["hourly_future_timestamps"] == 1


def test_returns_and_log_returns(spark):
    s = series(spark, [100, 110, 0, 5])
    r = by_date(features.simple_return(s), "return")
    lr = by_date(features.log_return(s), "log_return")
    assert r[0] is None and r[1] == pytest.approx(0.1) and r[2] == pytest.approx(-1.0) and r[3] is None
    assert lr[0] is None and lr[1] == pytest.approx(math.log(1.1)) and lr[2] is None and lr[3] is None


def test_moving_average_has_partial_windows(spark):
    assert by_date(features.moving_averages(series(spark, [1, 2, 3]), (7,)), "sma_7") == [1.0, 1.5, 2.0]


def test_momentum_and_volatility_warm_up(spark):
    s = features.rolling_volatility(features.momentum(series(spark, [100 + i * (-1) ** i for i in range(20)]), 7), (14, 30))
    rows = s.orderBy("date").collect()

    def first_present(col):
        return next(i for i, r in enumerate(rows, start=1) if r[col] is not None)

    assert first_present("mom_7") == 8
    assert first_present("vol_14") == 8
    assert first_present("vol_30") == 16


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, [1, 2, 4, 8], "AAA")
    both = a.unionByName(series(spark, [50, 40, 30, 20], "BBB"))
    alone = by_date(features.daily_features(a), "sma_7")
    mixed = by_date(features.daily_features(both).where(F.col("ticker") == "AAA"), "sma_7")
    assert alone == mixed


def test_regression_metrics_hand_computed(spark):
    preds = spark.createDataFrame([("AAA", "short", 1, 2.0, float(a)) for a in (1, 2, 3)], "ticker string, horizon string, run_id long, pred double, actual double")
    (m,) = evaluation.regression_metrics(preds).collect()
    assert m.mae == pytest.approx(2 / 3)
    assert m.rmse == pytest.approx(math.sqrt(2 / 3))
    assert m.r2 == pytest.approx(0.0)


def test_feature_quality_score_recency_steps(spark):
    as_of = dt.datetime(2024, 1, 11, 12, tzinfo=UTC)
    rows = []
    for t, age in (("A1", 1), ("A2", 2), ("A6", 6)):
        latest = D(2024, 1, 11) - dt.timedelta(days=age)
        for i in range(10):
            rows.append((t, latest - dt.timedelta(days=i), None if i == 9 else 0.01))
    feats = spark.createDataFrame(rows, "ticker string, date date, return_lag1 double")
    scores = {r.ticker: r.score for r in monitoring.feature_quality_score(feats, as_of).collect()}
    assert scores == pytest.approx({"A1": 93.0, "A2": 83.0, "A6": 63.0})


def test_performance_score_levels(spark):
    r2 = spark.createDataFrame([(f"T{i}", v) for i, v in enumerate((-2.0, 0.0, 0.3, 0.31))], "ticker string, r2 double")
    got = [(r.score, r.level) for r in monitoring.performance_score(r2).orderBy("ticker").collect()]
    assert got == [(0.0, "poor"), (50.0, "poor"), (65.0, "good"), (pytest.approx(65.5), "excellent")]


def test_model_staleness_counts_whole_days(spark):
    as_of = dt.datetime(2024, 1, 20, 12, tzinfo=UTC)
    runs = spark.createDataFrame(
        [(1, "AAA", "short", "forest", "p1", as_of - dt.timedelta(days=7, hours=23)),
         (2, "BBB", "short", "forest", "p2", as_of - dt.timedelta(days=8))],
        MODEL_RUNS,
    )
    tickers = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    got = {r.ticker: r.stale for r in monitoring.model_staleness(runs, tickers, as_of).where("horizon = 'short'").collect()}
    assert got == {"AAA": False, "BBB": True}


def test_metric_report_single_point(spark):
    as_of = dt.datetime(2024, 1, 20, tzinfo=UTC)
    pts = spark.createDataFrame([(as_of - dt.timedelta(days=1), "score", 5.0, {"ticker": "AAA"})], METRIC_POINTS)
    (r,) = monitoring.metric_report(pts, as_of).collect()
    assert r.std is None and r.trend == "down" and r.latest == 5.0
