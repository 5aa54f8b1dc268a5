"""What a daily history still lacks, by the trading days of each exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_days(keys: DataFrame) -> DataFrame:
    """Every date that an exchange has rows on: whether it is a trading day, and the number of trading days up to it.

    ``keys`` has distinct ``exchange``, ``ticker`` and ``date``.  A trading day
    has rows of at least half of the tickers whose history spans it.  The
    windows hold one row for each date of an exchange.
    """
    present = keys.groupBy("exchange", "date").agg(F.count("*").alias("present"))
    spans = keys.groupBy("exchange", "ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    ends = F.explode(F.array(F.struct(F.col("first").alias("date"), F.lit(1).alias("begin"), F.lit(0).alias("end")), F.struct(F.col("last").alias("date"), F.lit(0).alias("begin"), F.lit(1).alias("end"))))
    changes = spans.select("exchange", ends.alias("_e")).groupBy("exchange", F.col("_e.date").alias("date")).agg(F.sum("_e.begin").alias("begin"), F.sum("_e.end").alias("end"))
    so_far = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = present.join(changes, ["exchange", "date"], "left").fillna(0, ["begin", "end"])
    spanning = F.sum(F.col("begin") - F.col("end")).over(so_far) + F.col("end")
    days = days.withColumn("trading", 2 * F.col("present") >= spanning)
    return days.select("exchange", "date", "trading", F.count_if("trading").over(so_far).alias("number"))


def missing_ranges(daily: DataFrame) -> DataFrame:
    """Trading days without a row inside each ticker's history, neighbours joined to ranges.

    The exchange is the text after the ticker's last dot.  Only stored rows are
    numbered and compared with the next one, so complete tickers cost no more
    than their own rows.
    """
    exchange = F.when(F.col("ticker").contains("."), F.substring_index("ticker", ".", -1)).otherwise("")
    keys = daily.select("ticker", "date").distinct().withColumn("exchange", exchange)
    days = trading_days(keys)
    placed = keys.join(days, ["exchange", "date"])
    last = F.max_by(F.col("number") + F.when(F.col("trading"), 0).otherwise(1), "date")
    bounds = placed.groupBy("exchange", "ticker").agg(F.min_by("number", "date").alias("lowest"), last.alias("highest"))
    edges = bounds.select("exchange", "ticker", F.explode(F.array("lowest", "highest")).alias("number"))
    held = placed.where("trading").select("exchange", "ticker", "number").unionByName(edges)
    following = F.lead("number").over(Window.partitionBy("exchange", "ticker").orderBy("number"))
    gaps = held.withColumn("until", following).where(F.col("until") > F.col("number") + 1)
    gaps = gaps.select("exchange", "ticker", (F.col("number") + 1).alias("first"), (F.col("until") - 1).alias("last"))
    dates = days.where("trading")
    starts = dates.select("exchange", F.col("number").alias("first"), F.col("date").alias("start_date"))
    ends = dates.select("exchange", F.col("number").alias("last"), F.col("date").alias("end_date"))
    found = gaps.join(starts, ["exchange", "first"]).join(ends, ["exchange", "last"])
    return found.select("ticker", "start_date", "end_date", (F.col("last") - F.col("first") + 1).alias("days"))
