"""Data profiles and quality checks.

A check counts rows that match a condition, or keys that occur more than
once, per ticker.  All checks on one table run in a single scan: rows are
aggregated per bar key, then per ticker, and the counts are unpivoted to
``(ticker, name, level, value)`` rows.  Every ticker of the table gets a row
for every check, 0 when clean.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import utc_midnight
from barsmith.schemas import DAILY_KEY, INTRADAY_KEY, VALUE_COLUMNS

CHECK_RESULT_COLUMNS = ["ticker", "name", "level", "value"]


@dataclass(frozen=True)
class Check:
    """A named quality check.

    ``condition`` (a Column or SQL expression text) counts matching rows;
    ``duplicate_key`` instead counts keys that occur more than once.  A check
    given without a level has level ``info``.
    """

    name: str
    condition: Column | str | None = None
    level: str = "info"
    duplicate_key: tuple[str, ...] | None = None

    def predicate(self) -> Column:
        if isinstance(self.condition, str):
            return F.expr(self.condition)
        return self.condition


def intraday_checks(as_of: _dt.datetime) -> list[Check]:
    """Checks of stored intraday bars: repeated keys, missing prices, future stamps."""
    limit = F.lit(as_of) + F.expr("INTERVAL 5 MINUTES")
    return [
        Check("hourly_duplicate_keys", level="error", duplicate_key=tuple(INTRADAY_KEY)),
        Check(
            "hourly_null_prices",
            F.col("open").isNull() | F.col("close").isNull() | F.col("ts").isNull(),
            level="error",
        ),
        Check("hourly_future_timestamps", F.col("ts") > limit, level="warn"),
    ]


def daily_checks() -> list[Check]:
    """Checks of stored daily bars: repeated dates and missing prices."""
    return [
        Check("daily_duplicate_dates", level="error", duplicate_key=tuple(DAILY_KEY)),
        Check("daily_missing_prices", F.col("open").isNull() | F.col("close").isNull(), level="error"),
    ]


def run_checks(
    bars: DataFrame,
    checks: Sequence[Check],
    by: str = "ticker",
    scope: Column | None = None,
) -> DataFrame:
    """Run ``checks`` over ``bars`` -> ``(ticker, name, level, value)``.

    ``scope`` limits what is counted (repeated keys are judged within it);
    tickers with nothing in scope still get rows of 0.  Only rows in scope are
    shuffled; a comparison with a plain column reaches the scan.
    """
    everyone = bars.select(F.col(by).alias("_everyone")).distinct()
    if scope is not None:
        bars = bars.where(scope)
    row_checks = [c for c in checks if c.duplicate_key is None]
    key_checks = [c for c in checks if c.duplicate_key is not None]
    keys = {c.duplicate_key for c in key_checks}

    flagged = bars.select(
        F.col(by).alias("_by"),
        *[F.col(k) for k in sorted({k for key in keys for k in key} - {by})],
        *[F.coalesce(c.predicate(), F.lit(False)).alias(f"_r{i}") for i, c in enumerate(row_checks)],
    )
    counts = []
    if len(keys) == 1:
        # Fuse: one aggregate per bar key carries the row counts as well.
        (key,) = keys
        group = ["_by", *[k for k in key if k != by]]
        per_key = flagged.groupBy(*group).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(f"_r{i}").alias(f"_r{i}") for i in range(len(row_checks))],
        )
        per_ticker = per_key.groupBy("_by").agg(
            *[F.count_if(F.col("_n") > 1).alias(c.name) for c in key_checks],
            *[F.sum(f"_r{i}").cast("bigint").alias(c.name) for i, c in enumerate(row_checks)],
        )
        counts.append(per_ticker)
    else:
        if row_checks:
            counts.append(
                flagged.groupBy("_by").agg(
                    *[F.count_if(f"_r{i}").alias(c.name) for i, c in enumerate(row_checks)]
                )
            )
        for c in key_checks:
            group = ["_by", *[k for k in c.duplicate_key if k != by]]
            per_key = flagged.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
            counts.append(per_key.groupBy("_by").agg(F.count_if(F.col("_n") > 1).alias(c.name)))
    wide = counts[0]
    for other in counts[1:]:
        wide = wide.join(other, "_by", "full")
    if scope is not None:
        wide = everyone.join(wide, F.col("_everyone").eqNullSafe(F.col("_by")), "left").drop("_by").withColumnRenamed("_everyone", "_by")
    names = [c.name for c in checks]
    levels = F.create_map(*[x for c in checks for x in (F.lit(c.name), F.lit(c.level))])
    long = wide.unpivot("_by", names, "name", "value")
    return long.select(
        F.col("_by").alias("ticker"),
        "name",
        levels[F.col("name")].alias("level"),
        F.coalesce(F.col("value").cast("bigint"), F.lit(0).cast("bigint")).alias("value"),
    )


def qc_suite(
    intraday: DataFrame,
    daily: DataFrame,
    as_of: _dt.datetime,
    since: _dt.date | None = None,
) -> DataFrame:
    """All checks on both tables; with ``since``, only rows on or after that UTC day count."""
    intraday_scope = None if since is None else F.col("ts") >= F.lit(utc_midnight(since))
    daily_scope = None if since is None else F.col("date") >= F.lit(since)
    return run_checks(intraday, intraday_checks(as_of), scope=intraday_scope).unionByName(
        run_checks(daily, daily_checks(), scope=daily_scope)
    )


def incremental_scope_start(as_of: _dt.datetime, days_back: int = 1) -> _dt.date:
    """First UTC day an incremental check looks at."""
    return as_of.astimezone(_dt.timezone.utc).date() - _dt.timedelta(days=days_back)


def profile_bars(bars: DataFrame, time_col: str = "ts", value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Per ticker: rows, first and last time, NULLs per value column, surplus rows on repeated times.

    Surplus counts rows beyond one per distinct time, across intervals.  Rows are
    first aggregated per ``(ticker, time)``, so a hot ticker is combined map-side.
    """
    per_time = bars.groupBy("ticker", time_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in value_columns],
    )
    return per_time.groupBy("ticker").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
        *[F.sum(f"null_{c}").cast("bigint").alias(f"null_{c}") for c in value_columns],
        (F.sum("_n") - F.count(time_col)).cast("bigint").alias(f"surplus_{time_col}"),
    )


def profile_daily(bars: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Per ticker: rows, first and last date, NULLs per value column (repeated keys included)."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in value_columns],
    )
