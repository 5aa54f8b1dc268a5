"""Windowed features of clean daily bars.

Every window is ordered by ``(date, seq)`` within a ticker; lags, averages
and horizons count rows, not calendar days, and gaps are not filled.  Each
operator takes an optional window ``w``: by default a whole-series window
partitioned by ticker, and in the jobs the chunked window of
``barsmith.operators.series``, which gives the same values without holding a
whole series in one task.  All features of one table share that window, so
Spark plans one exchange for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions import log_ratio, ratio_minus_one

FEATURE_TABLE_COLUMNS = [
    "ticker", "date", "seq", "open", "high", "low", "close", "adj_close", "volume",
    "return", "log_return", "sma_7", "sma_21", "mom_7", "vol_14",
]


def series_window(key: str = "ticker", order: Sequence[str] = ("date", "seq")) -> WindowSpec:
    return Window.partitionBy(key).orderBy(*order)


def trailing(n: int, w: WindowSpec | None = None) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return (w or series_window()).rowsBetween(1 - n, Window.currentRow)


def simple_return_col(price: str = "close", w: WindowSpec | None = None):
    return ratio_minus_one(price, F.lag(price).over(w or series_window()))


def log_return_col(price: str = "close", w: WindowSpec | None = None):
    return log_ratio(price, F.lag(price).over(w or series_window()))


def moving_average_col(n: int, price: str = "close", w: WindowSpec | None = None):
    return F.avg(price).over(trailing(n, w))


def momentum_col(n: int = 7, price: str = "close", w: WindowSpec | None = None):
    return ratio_minus_one(price, F.lag(price, n).over(w or series_window()))


def volatility_col(n: int, min_periods: int | None = None, source: str = "log_return", w: WindowSpec | None = None):
    """Population standard deviation over the last ``n`` rows, not annualised.

    NULL unless at least ``min_periods`` (default ``n // 2``) values are present.
    """
    frame = trailing(n, w)
    need = n // 2 if min_periods is None else min_periods
    return F.when(F.count(source).over(frame) >= need, F.stddev_pop(source).over(frame))


def simple_return(series: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """``return = close / previous close - 1``; NULL on the first row and after a zero close."""
    return series.withColumn("return", simple_return_col(w=w))


def log_return(series: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """``log_return = ln(close / previous close)``; undefined values are NULL, never infinite."""
    return series.withColumn("log_return", log_return_col(w=w))


def moving_averages(series: DataFrame, windows: Sequence[int] = (7, 21), w: WindowSpec | None = None) -> DataFrame:
    """``sma_n``: mean close of the current row and up to ``n - 1`` before it."""
    return series.withColumns({f"sma_{n}": moving_average_col(n, w=w) for n in windows})


def momentum(series: DataFrame, periods: int = 7, w: WindowSpec | None = None) -> DataFrame:
    """``mom_n = close / close n rows back - 1``."""
    return series.withColumn(f"mom_{periods}", momentum_col(periods, w=w))


def rolling_volatility(series: DataFrame, windows: Sequence[int] = (14, 30), w: WindowSpec | None = None) -> DataFrame:
    """``vol_n`` of log returns; needs ``n // 2`` non-NULL returns in the window."""
    with_lr = series if "log_return" in series.columns else log_return(series, w)
    return with_lr.withColumns({f"vol_{n}": volatility_col(n, w=w) for n in windows})


def daily_features(
    clean: DataFrame,
    sma_windows: Sequence[int] = (7, 21),
    momentum_periods: int = 7,
    vol_windows: Sequence[int] = (14,),
    w: WindowSpec | None = None,
) -> DataFrame:
    """The feature table: one row out per clean row in, with returns, averages,
    momentum and volatility.  ``vol_30`` is opt-in through ``vol_windows``."""
    first = clean.withColumns(
        {
            "return": simple_return_col(w=w),
            "log_return": log_return_col(w=w),
            **{f"sma_{n}": moving_average_col(n, w=w) for n in sma_windows},
            f"mom_{momentum_periods}": momentum_col(momentum_periods, w=w),
        }
    )
    return first.withColumns({f"vol_{n}": volatility_col(n, w=w) for n in vol_windows})


def lag_features(df: DataFrame, col: str = "return", n_lags: int = 5, w: WindowSpec | None = None) -> DataFrame:
    """``{col}_lag1`` ... ``{col}_lagN``: the value k rows earlier of the same ticker."""
    w = w or series_window()
    return df.withColumns({f"{col}_lag{k}": F.lag(col, k).over(w) for k in range(1, n_lags + 1)})
