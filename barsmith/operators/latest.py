"""Newest rows per group (top-k by time).

Per-group top-k is a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit``: each task keeps only its k best rows per group before the
shuffle, so a hot group never ships its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``by`` under ``order``; smaller groups keep all rows."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_bars(bars: DataFrame, n: int = 10, by: Sequence[str] = ("ticker",), time_col: str = "date") -> DataFrame:
    """Newest ``n`` stored bars per group, newest first (ties: larger ``seq`` first), without ``adj_close``."""
    ranked = top_per_group(bars, by, [F.col(time_col).desc(), F.col("seq").desc()], n)
    rest = [c for c in ("open", "high", "low", "close", "volume", "seq")]
    return ranked.select(*by, "rank", time_col, *rest)


def latest_row(df: DataFrame, by: Sequence[str] = ("ticker",), order: Sequence[Column] | None = None) -> DataFrame:
    """The single newest row per group (greatest date, then greatest seq)."""
    order = order or [F.col("date").desc(), F.col("seq").desc()]
    return top_per_group(df, by, order, 1, "_rank").drop("_rank")


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Per ticker and horizon, the prediction row with the greatest date, then scored_at, then run_id."""
    order = [F.col("date").desc(), F.col("scored_at").desc(), F.col("run_id").desc()]
    return latest_row(predictions, ("ticker", "horizon"), order)


def prediction_history(predictions: DataFrame, n: int = 200) -> DataFrame:
    """Per ticker, horizon and run, the newest ``n`` scored rows, rank 1 the newest date."""
    ranked = top_per_group(predictions, ("ticker", "horizon", "run_id"), [F.col("date").desc()], n)
    return ranked.select("ticker", "horizon", "run_id", "rank", "date", "actual", "pred")
