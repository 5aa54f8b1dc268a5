"""Small column expressions: safe ratios, NaN handling, clipping, UTC days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_minus_one(num: Column | str, den: Column | str) -> Column:
    """``num / den - 1``; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den)) - F.lit(1.0)


def log_ratio(num: Column | str, den: Column | str) -> Column:
    """Natural log of ``num / den``; NULL when the ratio is undefined or not positive."""
    ratio = F.try_divide(_col(num), _col(den))
    return F.when(ratio > 0, F.log(ratio))


def nan_to_null(c: Column | str) -> Column:
    """NaN marks a missing vendor value; store it as NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_long(c: Column | str) -> Column:
    """Vendor float to an integer count: NaN becomes NULL, else truncated toward zero."""
    return nan_to_null(c).try_cast("bigint")


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` would skip it)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), c)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: _dt.date) -> _dt.datetime:
    """The instant at which ``day`` begins in UTC, to compare times with as a range."""
    return _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)


def whole_days_since_ts(start: Column | str, end: Column) -> Column:
    """Whole elapsed days from instant ``start`` to instant ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(_col(start))
    return F.floor(micros / (SECONDS_PER_DAY * 1_000_000)).cast("int")


def whole_days_since_date(day: Column | str, end: Column) -> Column:
    """Whole elapsed days from midnight UTC of ``day`` to instant ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_date(_col(day)).cast("long") * (SECONDS_PER_DAY * 1_000_000)
    return F.floor(micros / (SECONDS_PER_DAY * 1_000_000)).cast("int")


def weekdays_after(day: Column | str, n: int) -> Column:
    """The date ``n`` weekdays after ``day`` (Saturday and Sunday skipped, no holidays).

    A weekend start rolls back to the Friday before counting.
    """
    wd = F.weekday(_col(day))  # Monday = 0 ... Sunday = 6
    offset = (
        F.lit(n)
        - F.greatest(wd - 4, F.lit(0))
        + F.lit(2) * F.floor((F.least(wd, F.lit(4)) + F.lit(n)) / 5)
    )
    return F.date_add(_col(day), offset.cast("int"))
