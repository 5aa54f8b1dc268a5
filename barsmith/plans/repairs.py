"""Repair of stored bars that were polled while still open."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.merging import corrected, corrections
from barsmith.plans.common import DEFAULT_AS_OF, output_dir, table
from barsmith.plans.ingest import add_daily, add_intraday, daily_deliveries, intraday_deliveries
from barsmith.schemas import DAILY_COLUMNS, DAILY_KEY, INTRADAY_COLUMNS, INTRADAY_KEY
from barsmith.sources.tables import write_snapshot


def run_repair_partial_bars(
    spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, years: int = 10, days_back: int = 600, store: str | None = None
) -> DataFrame:
    """Give stored bars the vendor's last delivered values; one row per repaired bar.

    A bar stored while its period was open keeps its first values for good,
    because loads never change a stored key.  This job loads what landed, then
    compares the first stored row of each key with the key's last delivery.
    Both repaired tables become new snapshots of ``store``.  Running it again
    repairs nothing.
    """
    store = output_dir(spark, "repair_partial_bars", store)
    # Reading times and dates out of text is most of the work, so it is done once for the loads and the comparison.
    daily_polls = write_snapshot(daily_deliveries(table(spark, root, "daily_polls"), as_of, years), f"{store}/daily_deliveries")
    intraday_polls = write_snapshot(intraday_deliveries(table(spark, root, "bar_polls"), as_of, days_back), f"{store}/intraday_deliveries")
    add_daily(daily_polls, table(spark, root, "daily_bars", store), f"{store}/daily_bars_added", as_of, years)
    add_intraday(intraday_polls, table(spark, root, "intraday_bars", store), f"{store}/intraday_bars_added", as_of, days_back)

    def repair(name: str, columns: list[str], key: list[str], polls: DataFrame) -> DataFrame:
        stored = table(spark, root, name, store).select(*columns)
        fixes = write_snapshot(corrections(stored, polls, key), f"{store}/{name}_repairs")
        write_snapshot(corrected(stored, fixes, key).select(*columns), f"{store}/{name}")
        return fixes

    intraday = repair("intraday_bars", INTRADAY_COLUMNS, INTRADAY_KEY, intraday_polls)
    daily = repair("daily_bars", DAILY_COLUMNS, DAILY_KEY, daily_polls)
    columns = ["bars", "ticker", "ts", "interval", "open", "high", "low", "close", "volume", F.col("was_close").alias("stored_close"), F.col("was_volume").alias("stored_volume")]
    as_daily = daily.withColumns({"bars": F.lit("daily"), "interval": F.lit("1d"), "ts": F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" 00:00:00Z")))})
    return intraday.withColumn("bars", F.lit("intraday")).select(*columns).unionByName(as_daily.select(*columns))
