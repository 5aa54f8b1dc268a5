"""Intraday bars to daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import utc_date

DAILY_ROLLUP_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]


def ohlcv_rollup(bars: DataFrame, interval: str | None = "60m", time_zone: str | None = None) -> DataFrame:
    """Roll intraday bars of one interval up to one daily bar per ticker and day.

    Rows are ordered by ``ts`` then ``seq``.  ``open`` is the first non-NULL
    open, ``close`` and ``adj_close`` the last non-NULL values, ``high`` and
    ``low`` the extremes, ``volume`` the sum (0 when every volume is NULL).
    Days are cut in UTC unless ``time_zone`` names the exchange's zone.
    """
    if interval is not None:
        bars = bars.where(F.col("interval") == interval)
    if time_zone:
        day = F.to_date(F.from_utc_timestamp("ts", time_zone))
    else:
        day = utc_date("ts")
    return bars.groupBy("ticker", day.alias("date")).agg(*rollup_aggregates())


def rollup_aggregates() -> list:
    """The daily bar's aggregates over intraday rows ordered by ``(ts, seq)``."""
    order = F.struct("ts", "seq")

    def when_present(c: str):
        # A NULL ordering key makes min_by/max_by skip the row.
        return F.when(F.col(c).isNotNull(), order)

    return [
        F.min_by("open", when_present("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", when_present("close")).alias("close"),
        F.max_by("adj_close", when_present("adj_close")).alias("adj_close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
    ]
