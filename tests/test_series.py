"""Chunked series windows equal whole-series windows.

Chunks and copy pieces are made tiny here so that every series spans many
chunks; the prices, dates and repeat counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import datasets, features, series
from barsmith.schemas import DAILY_BARS, HORIZONS
from compare import normalized

LOOKBACK = 31


def _bars(spark):
    rows, seq = [], 0
    start = dt.date(2020, 1, 1)
    for ticker, n, repeats in (("AAA", 400, {37: 5, 150: 200, 151: 2}), ("BBB", 50, {})):
        for i in range(n):
            close = 100.0 + 10 * ((i * 7919) % 13) / 13.0 + (0.0 if i % 97 else -100.0)
            seq += 1
            row = (ticker, start + dt.timedelta(days=i), close, close + 1, close - 1, close, None if i % 11 == 0 else close, 1000 + i, seq)
            rows.extend([row] * repeats.get(i, 1))
    # A second arrival for one key, and a NULL volume.
    rows.append(("AAA", start + dt.timedelta(days=10), 1.0, 1.0, 1.0, 1.0, 1.0, None, 10_000))
    return spark.createDataFrame(rows, DAILY_BARS)


def _compute(rows, w):
    out = features.lag_features(features.daily_features(rows, vol_windows=(14, 30), w=w), w=w)
    return datasets.with_labels(out, HORIZONS, w=w)


def test_chunked_windows_equal_whole_series_windows(spark):
    bars = _bars(spark)
    whole = _compute(bars, features.series_window())
    chunked = series.on_series(bars, _compute, back=LOOKBACK, ahead=63, chunk_rows=64)
    assert chunked.columns == whole.columns
    assert normalized(chunked.collect()) == normalized(whole.collect())


def test_plain_window_is_used_when_series_fit_a_chunk(spark):
    bars = _bars(spark)
    out = series.on_series(bars, _compute, back=LOOKBACK, ahead=63)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" not in plan


def test_positions_cover_each_series_exactly_once(spark):
    bars = _bars(spark)
    placed = series.positions(bars, ["ticker"], ["date", "seq"], copy_piece_rows=3)
    got = placed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(series.POS).alias("d"), F.max(series.POS).alias("hi"), F.max(series.LEN).alias("len")
    )
    for r in got.collect():
        assert r.n == r.d == r.hi + 1 == r.len
    # Positions follow (date, seq): the first row is the earliest of each ticker.
    first = {r.ticker: r.date for r in placed.where(F.col(series.POS) == 0).collect()}
    assert first == {"AAA": dt.date(2020, 1, 1), "BBB": dt.date(2020, 1, 1)}


@pytest.mark.parametrize("gap", [0, 3])
def test_split_by_positions_equals_split_by_window(spark, gap):
    bars = _bars(spark).withColumn("horizon", F.lit("short"))
    by_window = datasets.chronological_split(bars, 0.8, gap=gap, longest=0)
    by_position = datasets.chronological_split(bars, 0.8, gap=gap, longest=10**9)
    assert by_position.columns == by_window.columns
    assert normalized(by_position.collect()) == normalized(by_window.collect())


CHUNKED_JOBS = ["daily_features", "rolling_volatility", "lag_features", "dataset_long", "chronological_split", "latest_row"]


def test_split_sorts_its_rows_once(spark):
    rows = spark.range(50).selectExpr("'short' AS horizon", "'AAA' AS ticker", "date_add(DATE'2024-01-01', CAST(id AS int)) AS date", "id AS seq")
    split = datasets.chronological_split(rows, longest=50)
    assert split._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1
    assert [r.split for r in split.orderBy("seq").collect()] == ["train"] * 40 + ["test"] * 10
