"""Jobs that look after the stored history: checks of landed polls before loading, and gaps in the daily bars."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import parse_bar_date, parse_bar_time
from barsmith.operators.completeness import missing_ranges
from barsmith.operators.merging import fill_daily_gaps
from barsmith.plans.common import DEFAULT_AS_OF, output_dir, table
from barsmith.plans.ingest import run_backfill_daily
from barsmith.sources.tables import append_load, write_snapshot


def poll_faults(time: Column, future: Column) -> Column:
    """Names of everything that makes a landed row unusable, in alphabetical order; empty for a usable row."""
    no_price = [F.col(c).isNull() | F.isnan(c) for c in ("open", "close")]
    faults = {"bad_time": time.isNull(), "future": F.coalesce(future, F.lit(False)), "missing_price": no_price[0] | no_price[1], "no_ticker": F.col("ticker").isNull()}
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()]))


def run_validate_polls(spark: SparkSession, root: str, late_minutes: int = 5, store: str | None = None) -> DataFrame:
    """Set unusable landed rows aside with their reasons; one row per quarantined row.

    Loads keep the first value of a bar for good, so a faulty row must be caught
    before them.  The accepted rows are written as they landed, for later loads
    to read.  Rows delivered twice are reported once.
    """
    store = output_dir(spark, "validate_polls", store)
    time = parse_bar_time("ts_text")
    late = time > F.col("polled_at") + F.make_dt_interval(mins=F.lit(late_minutes))
    judged = {
        "intraday": ("bar_polls", "ts_text", poll_faults(time, late)),
        "daily": ("daily_polls", "date_text", poll_faults(parse_bar_date("date_text"), F.lit(False))),
    }
    found = []
    for source, (name, text, faults) in judged.items():
        polls = table(spark, root, name)
        write_snapshot(polls.where(F.size(faults) == 0), f"{store}/{name}_accepted")
        faulty = polls.select(F.lit(source).alias("source"), "seq", "batch_id", "ticker", F.col(text).alias("time_text"), faults.alias("reasons"))
        found.append(faulty.where(F.size("reasons") > 0).dropDuplicates(["seq"]))
    return write_snapshot(found[0].unionByName(found[1]), f"{store}/polls_quarantined")


def run_complete_history(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Fill gaps of the daily history from landed polls, then from intraday bars; the date ranges still missing.

    Running it again adds no bars and gives the same ranges.
    """
    store = output_dir(spark, "complete_history", store)
    run_backfill_daily(spark, root, as_of, store=store)
    rolled = fill_daily_gaps(table(spark, root, "intraday_bars", store), table(spark, root, "daily_bars", store))
    append_load(rolled, f"{store}/daily_bars_added")
    return write_snapshot(missing_ranges(table(spark, root, "daily_bars", store)), f"{store}/missing_ranges")
