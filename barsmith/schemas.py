"""Declared schemas and the column lists the operators share."""

from __future__ import annotations

from pyspark.sql import types as T

# The six value columns of a bar.
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

DAILY_KEY = ["ticker", "date"]
INTRADAY_KEY = ["ticker", "ts", "interval"]

DAILY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "seq"]
INTRADAY_COLUMNS = ["ticker", "ts", "interval", "open", "high", "low", "close", "adj_close", "volume", "seq"]

# Model inputs, in model order.
FEATURES = [
    "return_lag1",
    "return_lag2",
    "return_lag3",
    "return_lag4",
    "return_lag5",
    "sma_7",
    "sma_21",
    "mom_7",
    "vol_14",
    "volume",
]

# Forecast horizons: name -> rows ahead.
HORIZONS = {"short": 1, "long": 63}


def label_name(rows_ahead: int) -> str:
    """Label column of a horizon: ``y_day1`` for the next row, else ``y_<rows>``."""
    return "y_day1" if rows_ahead == 1 else f"y_{rows_ahead}"


_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()

BAR_POLLS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("batch_id", _L),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("ticker", _S),
        T.StructField("interval", _S),
        T.StructField("ts_text", _S),
        *[T.StructField(c, _D) for c in PRICE_COLUMNS],
        T.StructField("volume", _D),
    ]
)

DAILY_POLLS = T.StructType(
    [
        T.StructField("seq", _L),
        T.StructField("batch_id", _L),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("ticker", _S),
        T.StructField("date_text", _S),
        *[T.StructField(c, _D) for c in PRICE_COLUMNS],
        T.StructField("volume", _D),
    ]
)

DAILY_BARS = T.StructType(
    [
        T.StructField("ticker", _S),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, _D) for c in PRICE_COLUMNS],
        T.StructField("volume", _L),
        T.StructField("seq", _L),
    ]
)

INTRADAY_BARS = T.StructType(
    [
        T.StructField("ticker", _S),
        T.StructField("ts", T.TimestampType()),
        T.StructField("interval", _S),
        *[T.StructField(c, _D) for c in PRICE_COLUMNS],
        T.StructField("volume", _L),
        T.StructField("seq", _L),
    ]
)

METRIC_POINTS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("name", _S),
        T.StructField("value", _D),
        T.StructField("tags", T.MapType(_S, _S)),
    ]
)

STAGE_LOG = T.StructType(
    [
        T.StructField("run_id", _S),
        T.StructField("ticker", _S),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("stage", _S),
        T.StructField("status", _S),
        T.StructField("rows_processed", _L),
        T.StructField("duration_seconds", _D),
        T.StructField("error_message", _S),
    ]
)

RUN_RESULTS = T.StructType(
    [
        T.StructField("run_id", _S),
        T.StructField("ticker", _S),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status", _S),
        T.StructField("total_duration_seconds", _D),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("ticker", _S),
        T.StructField("horizon", _S),
        T.StructField("algorithm", _S),
        T.StructField("path", _S),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

METRICS_STRUCT = T.StructType(
    [T.StructField("mae", _D), T.StructField("rmse", _D), T.StructField("r2", _D)]
)

EVALUATION_REPORT = T.StructType(
    [
        T.StructField("rows_total", _L),
        T.StructField("rows_test", _L),
        T.StructField("model", METRICS_STRUCT),
        T.StructField("baseline", METRICS_STRUCT),
        T.StructField(
            "sample",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("date", T.DateType()),
                        T.StructField("actual", _D),
                        T.StructField("pred", _D),
                    ]
                )
            ),
        ),
        T.StructField("ticker", _S),
        T.StructField("horizon", _S),
    ]
)
