"""Shared inputs of the jobs: stored tables and the derived daily series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.cleaning import clean_daily
from barsmith.operators.datasets import chronological_split, stacked_datasets, training_rows, with_labels
from barsmith.operators.features import daily_features, lag_features
from barsmith.operators.latest import latest_row, top_per_group
from barsmith.operators.series import longest_series, on_series
from barsmith.schemas import HORIZONS
from barsmith.session import new_run_dir
from barsmith.sources.tables import current_table, newest_snapshot, read_snapshot

UTC = _dt.timezone.utc
# A check time after every stored bar.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=UTC)


def table(spark: SparkSession, root: str, name: str, store: str | None = None) -> DataFrame:
    return current_table(spark, root, name, store)


def output_dir(spark: SparkSession, label: str, store: str | None = None) -> str:
    """Where a job writes: the store it shares with other jobs, or a fresh folder of its own."""
    return store.rstrip("/") if store else new_run_dir(spark, label)


def clean_daily_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The clean daily table of the store if it has one, else the daily bars cleaned now."""
    if store and newest_snapshot(spark, f"{store.rstrip('/')}/clean_daily"):
        return read_snapshot(spark, f"{store.rstrip('/')}/clean_daily")
    return clean_daily(table(spark, root, "daily_bars", store))


# Deepest look-back of any series value, through chained windows: vol_30 is
# a deviation over 30 log returns, each reaching one more row back.
SERIES_LOOKBACK = 31


def series_features(clean: DataFrame, label_rows: tuple[int, ...] = (), longest: int | None = None, label_dates: bool = False) -> DataFrame:
    """Features, lagged returns and (for ``label_rows``) forward-return labels, dated if asked, in one window pass."""

    def compute(rows: DataFrame, w) -> DataFrame:
        out = lag_features(daily_features(rows, w=w), w=w)
        if label_rows:
            out = with_labels(out, {str(h): h for h in label_rows}, w=w, dates=label_dates)
        return out

    return on_series(clean, compute, back=SERIES_LOOKBACK, ahead=max(label_rows, default=0), longest=longest)


def feature_rows(spark: SparkSession, root: str, label_rows: tuple[int, ...] = (), store: str | None = None) -> DataFrame:
    """The feature table joined with its lagged returns (one window pass), optionally labelled."""
    return series_features(clean_daily_bars(spark, root, store), label_rows)


def newest_features(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's newest feature row, computed from the few rows it looks back on."""
    rows = SERIES_LOOKBACK + 1
    newest = top_per_group(clean_daily_bars(spark, root), ["ticker"], [F.col("date").desc(), F.col("seq").desc()], rows, "_rank")
    return latest_row(series_features(newest.drop("_rank"), longest=rows))


def stacked(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Short and long labelled datasets in one frame, tagged by horizon."""
    return stacked_datasets(feature_rows(spark, root, tuple(HORIZONS.values()), store))


def split_clean_bars(clean: DataFrame, frac_train: float = 0.8) -> DataFrame:
    """Model-ready rows of both horizons marked train or test in time order.

    The longest clean series bounds every ticker's training rows too, so it is
    measured once for both the features and the split.
    """
    longest = longest_series(clean)
    labelled = series_features(clean, tuple(HORIZONS.values()), longest)
    return chronological_split(training_rows(stacked_datasets(labelled)), frac_train, longest=longest)


def split_rows(spark: SparkSession, root: str, frac_train: float = 0.8) -> DataFrame:
    """The split training rows of the stored daily bars."""
    return split_clean_bars(clean_daily_bars(spark, root), frac_train)


def tickers_of(df: DataFrame) -> DataFrame:
    return df.select("ticker").distinct()
