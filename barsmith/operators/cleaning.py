"""Cleaning and repair of stored bars.

Three duplicate rules exist side by side, all ordered by ``seq`` (arrival
order) so the survivor is never arbitrary: the first arrival wins on insert
and in intraday cleaning, and the quality repair keeps the last stored row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.schemas import DAILY_KEY, INTRADAY_KEY, VALUE_COLUMNS


def _pick_per_key(df: DataFrame, key: Sequence[str], order: str, first: bool) -> DataFrame:
    # One aggregate per key: partial aggregation runs before the shuffle, so
    # heavily repeated keys are reduced map-side instead of all landing in one
    # task the way a row_number window would.  Columns are picked one by one,
    # by the same order and so from the same row: values of fixed width allow a
    # hash aggregate, where a struct of them would have every row sorted.
    others = [c for c in df.columns if c not in key]
    pick = F.min_by if first else F.max_by
    return df.groupBy(*key).agg(*[pick(c, order).alias(f"_{c}") for c in others]).select(
        *[F.col(c if c in key else f"_{c}").alias(c) for c in df.columns]
    )


def first_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """The row with the smallest ``order`` value of each key."""
    return _pick_per_key(df, key, order, first=True)


def last_per_key(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` value of each key."""
    return _pick_per_key(df, key, order, first=False)


def fill_adj_close(df: DataFrame) -> DataFrame:
    return df.withColumn("adj_close", F.coalesce("adj_close", "close"))


def clean_daily(bars: DataFrame) -> DataFrame:
    """Drop rows without a date or close; fill a missing ``adj_close`` from ``close``.

    Repeated keys are kept: nothing is deduplicated.
    """
    return fill_adj_close(bars.where(F.col("date").isNotNull() & F.col("close").isNotNull()))


def clean_hourly(bars: DataFrame, key: Sequence[str] = INTRADAY_KEY) -> DataFrame:
    """Keep the first stored row of each key, then drop it when its close is NULL.

    A key whose first row has no close disappears even if a later row has one.
    """
    first = first_per_key(bars, key)
    return fill_adj_close(first.where(F.col("close").isNotNull()))


def drop_incomplete_bars(bars: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Remove rows in which any value column is NULL; repeated keys are not touched."""
    return bars.dropna(how="any", subset=list(value_columns))


def dedupe_keep_last(bars: DataFrame, key: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Keep only the last stored row (largest ``seq``) of each key, whatever its values."""
    return last_per_key(bars, key)


def apply_qc_actions(bars: DataFrame, key: Sequence[str] = INTRADAY_KEY) -> DataFrame:
    """Quality repairs in order: delete incomplete rows, then keep the last row per key."""
    return dedupe_keep_last(drop_incomplete_bars(bars), key)
