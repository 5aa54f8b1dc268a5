"""Merging new bars into stored tables without ever updating a stored key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import utc_date
from barsmith.operators.cleaning import first_per_key
from barsmith.operators.rollup import ohlcv_rollup
from barsmith.schemas import DAILY_KEY


def new_keys(batch: DataFrame, stored: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Rows of ``batch`` to insert: the first arrival of each key absent from ``stored``.

    This is ``INSERT ... ON CONFLICT DO NOTHING`` as a left anti join.  Callers
    that know the batch's time range should narrow ``stored`` to it first, so
    the join never shuffles the whole history.
    """
    first = first_per_key(batch, key, order)
    return first.join(stored.select(*key), list(key), "left_anti").select(*batch.columns)


def insert_if_absent(stored: DataFrame, batch: DataFrame, key: Sequence[str] = DAILY_KEY) -> DataFrame:
    """The stored table after the merge: every stored row unchanged plus the new keys."""
    added = new_keys(batch, stored, key).select(*stored.columns)
    return stored.unionByName(added)


def corrections(
    stored: DataFrame, deliveries: DataFrame, key: Sequence[str], values: Sequence[str] = ("open", "high", "low", "close", "volume"), order: str = "seq"
) -> DataFrame:
    """Values that the last delivery of a key corrects in its first stored row.

    One row per corrected key: the key, ``order`` of the stored row, the values
    after correction, and ``was_<value>`` before it.  A missing value never
    replaces one.  Only keys that were delivered again are compared, so the
    stored history is read once and just its matching rows are exchanged.
    """
    key = list(key)
    last = deliveries.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_last"))
    own = stored.select(*key, order, *values).join(last.select(*key), key, "left_semi")
    first = own.groupBy(*key).agg(F.min_by(F.struct(order, *values), order).alias("_own"))
    both = first.join(last, key)
    differs = reduce(lambda a, b: a | b, [F.col(f"_last.{v}").isNotNull() & ~F.col(f"_last.{v}").eqNullSafe(F.col(f"_own.{v}")) for v in values])
    return both.where(differs).select(
        *key, F.col(f"_own.{order}").alias(order),
        *[F.coalesce(f"_last.{v}", f"_own.{v}").alias(v) for v in values], *[F.col(f"_own.{v}").alias(f"was_{v}") for v in values],
    )


def corrected(stored: DataFrame, fixes: DataFrame, key: Sequence[str], values: Sequence[str] = ("open", "high", "low", "close", "volume"), order: str = "seq") -> DataFrame:
    """``stored`` with the values of ``corrections`` in place; all other rows as they are."""
    new = fixes.select(*key, order, F.struct(*values).alias("_new"))
    rows = stored.join(new, [*key, order], "left")
    keep = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in stored.columns]
    return rows.select(*keep)


def last_daily_dates(daily: DataFrame) -> DataFrame:
    """Latest stored daily date per ticker (one row per ticker)."""
    return daily.groupBy("ticker").agg(F.max("date").alias("_last_date"))


def bars_after_last_daily(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Intraday rows whose UTC day is after the ticker's last daily date.

    All rows of a ticker without daily bars are kept.  The per-ticker maxima are
    aggregated map-side first, so the join carries one row per ticker.
    """
    last = last_daily_dates(daily)
    joined = intraday.join(last, "ticker", "left")
    keep = F.col("_last_date").isNull() | (utc_date("ts") > F.col("_last_date"))
    return joined.where(keep).select(*intraday.columns)


def fill_daily_gaps(intraday: DataFrame, daily: DataFrame, interval: str | None = "60m") -> DataFrame:
    """Daily bars rolled up from intraday bars for every ticker-day missing from ``daily``.

    Days before, between and after the stored dates are all filled; stored days
    are never replaced.
    """
    rolled = ohlcv_rollup(intraday, interval)
    return rolled.join(daily.select(*DAILY_KEY), DAILY_KEY, "left_anti")
