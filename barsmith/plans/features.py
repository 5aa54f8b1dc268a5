"""Jobs over the daily series: features, labelled datasets, model-ready rows,
the time-ordered split, size gates and the newest feature row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import datasets, features
from barsmith.operators.series import on_series
from barsmith.plans.common import SERIES_LOOKBACK, clean_daily_bars, feature_rows, newest_features, output_dir, series_features, split_rows, stacked, table, tickers_of
from barsmith.schemas import FEATURES
from barsmith.sources.tables import write_snapshot

SERIES_KEYS = ["ticker", "date", "seq", "close"]


def run_simple_return(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker simple return of close on the clean daily series."""
    return on_series(clean_daily_bars(spark, root), features.simple_return, back=1).select(*SERIES_KEYS, "return")


def run_log_return(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker log return of close on the clean daily series."""
    return on_series(clean_daily_bars(spark, root), features.log_return, back=1).select(*SERIES_KEYS, "log_return")


def run_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker trailing 7- and 21-row moving averages of close."""
    averages = on_series(clean_daily_bars(spark, root), lambda rows, w: features.moving_averages(rows, (7, 21), w), back=20)
    return averages.select(*SERIES_KEYS, "sma_7", "sma_21")


def run_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker 7-row momentum of close."""
    return on_series(clean_daily_bars(spark, root), lambda rows, w: features.momentum(rows, 7, w), back=7).select(*SERIES_KEYS, "mom_7")


def run_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker 14- and 30-row population volatility of log returns."""
    vols = on_series(clean_daily_bars(spark, root), lambda rows, w: features.rolling_volatility(rows, (14, 30), w), back=SERIES_LOOKBACK)
    return vols.select(*SERIES_KEYS, "vol_14", "vol_30")


def run_daily_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build the feature table from the clean daily bars and write it."""
    out = series_features(clean_daily_bars(spark, root, store)).select(*features.FEATURE_TABLE_COLUMNS)
    return write_snapshot(out, f"{output_dir(spark, 'daily_features', store)}/features")


def run_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker returns of the five previous rows of the feature table."""
    return feature_rows(spark, root).select(
        "ticker", "date", "seq", "return", *[f"return_lag{k}" for k in range(1, 6)]
    )


def _dataset(spark: SparkSession, root: str, rows_ahead: int, label: str, store: str | None) -> DataFrame:
    out = datasets.labelled_dataset(feature_rows(spark, root, (rows_ahead,), store), rows_ahead)
    return write_snapshot(out, f"{output_dir(spark, label, store)}/{label}")


def run_dataset_short(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Short-horizon labelled dataset (next row's return); written as a table."""
    return _dataset(spark, root, 1, "dataset_short", store)


def run_dataset_long(spark: SparkSession, root: str, horizon: int = 63, store: str | None = None) -> DataFrame:
    """Long-horizon labelled dataset (return ``horizon`` rows ahead); written as a table."""
    return _dataset(spark, root, horizon, "dataset_long", store)


def run_build_datasets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Both labelled datasets from one feature pass; each written as its own table."""
    run_dir = output_dir(spark, "build_datasets", store)
    both = write_snapshot(stacked(spark, root, store), f"{run_dir}/datasets_stacked")
    for horizon, label in (("short", "y_day1"), ("long", "y_63")):
        part = both.where(F.col("horizon") == horizon).drop("horizon").withColumnRenamed("label", label)
        write_snapshot(part, f"{run_dir}/dataset_{horizon}")
    return both


def run_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows of both horizons: all ten features and the label present."""
    return datasets.training_rows(stacked(spark, root))


def run_chronological_split(spark: SparkSession, root: str, frac_train: float = 0.8) -> DataFrame:
    """Training rows of each ticker and horizon marked train or test in time order."""
    return split_rows(spark, root, frac_train).select("horizon", "ticker", "date", "seq", "label", "split")


def run_min_rows_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker size gate on clean rows, feature rows and complete long-horizon rows."""
    daily = table(spark, root, "daily_bars")
    clean = clean_daily_bars(spark, root)
    long_rows = datasets.training_rows(stacked(spark, root)).where(F.col("horizon") == "long")
    # The feature table has one row per clean bar, so the clean bars are counted for both.
    return datasets.min_rows_gate(clean, clean, long_rows, tickers=tickers_of(daily))


def run_latest_row(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker the newest feature row with its lagged returns."""
    return newest_features(spark, root).select("ticker", "date", "seq", "close", *FEATURES)
