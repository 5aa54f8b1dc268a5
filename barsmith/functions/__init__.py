"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from barsmith.functions.columns import (
    clip,
    log_ratio,
    nan_to_null,
    ratio_minus_one,
    to_long,
    utc_date,
    utc_midnight,
    weekdays_after,
    whole_days_since_date,
    whole_days_since_ts,
)

__all__ = [
    "clip",
    "log_ratio",
    "nan_to_null",
    "ratio_minus_one",
    "to_long",
    "utc_date",
    "utc_midnight",
    "weekdays_after",
    "whole_days_since_date",
    "whole_days_since_ts",
]
