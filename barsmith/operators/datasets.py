"""Labelled datasets, model-ready rows and the time-ordered split."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barsmith.functions import ratio_minus_one
from barsmith.operators.features import series_window
from barsmith.operators.series import DEFAULT_CHUNK_ROWS, LEN, POS, longest_series, positions
from barsmith.schemas import FEATURES, HORIZONS, label_name

DATASET_COLUMNS_HEAD = ["ticker", "date", "seq", "close", "return"]
DATASET_COLUMNS_TAIL = [
    "return_lag1", "return_lag2", "return_lag3", "return_lag4", "return_lag5",
    "sma_7", "sma_21", "mom_7", "vol_14", "volume",
]


def forward_return_col(rows_ahead: int, price: str = "close", w: WindowSpec | None = None):
    """Return realised ``rows_ahead`` rows later: NULL without enough later rows or on a zero close."""
    return ratio_minus_one(F.lead(price, rows_ahead).over(w or series_window()), price)


def with_labels(features: DataFrame, horizons: Mapping[str, int] = HORIZONS, w: WindowSpec | None = None, dates: bool = False) -> DataFrame:
    """Add one forward-return label column per horizon (``y_day1``, ``y_63``, ...).

    With ``dates``, ``<label>_date`` is the day of the later close, when the label becomes known.
    """
    labels = {label_name(h): forward_return_col(h, w=w) for h in horizons.values()}
    if dates:
        labels |= {f"{label_name(h)}_date": F.lead("date", h).over(w or series_window()) for h in horizons.values()}
    return features.withColumns(labels)


def labelled_dataset(features_with_lags: DataFrame, rows_ahead: int) -> DataFrame:
    """Features, lagged returns and the forward-return label; only unlabelled rows are dropped.

    Warm-up NULLs in the features stay.
    """
    label = label_name(rows_ahead)
    df = features_with_lags
    if label not in df.columns:
        df = df.withColumn(label, forward_return_col(rows_ahead))
    return df.where(F.col(label).isNotNull()).select(
        *DATASET_COLUMNS_HEAD, label, *DATASET_COLUMNS_TAIL
    )


def stacked_datasets(labelled: DataFrame, horizons: Mapping[str, int] = HORIZONS) -> DataFrame:
    """Every horizon's dataset in one frame, tagged ``horizon``, label in ``label``.

    One pass over the features: each row is expanded once per horizon instead
    of recomputing the windows for each dataset.  Dates of the labels, if there
    are any, come out as ``label_date``.
    """
    dated = all(f"{label_name(h)}_date" in labelled.columns for h in horizons.values())
    options = F.array(
        *[
            F.struct(
                F.lit(name).alias("horizon"), F.col(label_name(h)).alias("label"),
                *([F.col(f"{label_name(h)}_date").alias("label_date")] if dated else []),
            )
            for name, h in horizons.items()
        ]
    )
    exploded = labelled.withColumn("_h", F.explode(options))
    return exploded.where(F.col("_h.label").isNotNull()).select(
        F.col("_h.horizon").alias("horizon"),
        *DATASET_COLUMNS_HEAD,
        F.col("_h.label").alias("label"),
        *DATASET_COLUMNS_TAIL,
        *([F.col("_h.label_date").alias("label_date")] if dated else []),
    )


def training_rows(datasets: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Model-ready rows: date, every feature and the label non-NULL; features as doubles.

    Fails when a feature column is missing.
    """
    missing = [c for c in features if c not in datasets.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    keys = [c for c in ("horizon", "ticker", "date", "seq", "label_date") if c in datasets.columns]
    rows = datasets.select(*keys, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("label"))
    return rows.dropna(how="any", subset=["date", *features, "label"])


def chronological_split(
    rows: DataFrame,
    frac_train: float = 0.8,
    by: Sequence[str] = ("horizon", "ticker"),
    order: Sequence[str] = ("date", "seq"),
    gap: int = 0,
    cutoff_date=None,
    longest: int | None = None,
) -> DataFrame:
    """Mark rows ``train`` or ``test`` in time order, with no shuffling.

    Per group of ``by``, the first ``floor(n * frac_train)`` rows (a double
    product) train and the rest test.  ``gap`` drops that many rows after the
    last training row, so training labels cannot overlap the test period.  With
    ``cutoff_date``, rows dated before it train for every series alike, so a
    pooled model never trains on another series' test period.

    Groups no longer than a chunk of ``barsmith.operators.series`` (``longest``
    rows, measured when not given) are ranked by a window per group; otherwise
    the split is arithmetic on each row's position and its group's size, so no
    task holds a whole group.
    """
    if cutoff_date is not None:
        return rows.withColumn(
            "split", F.when(F.col("date") < F.lit(cutoff_date), "train").otherwise("test")
        )
    if longest is None:
        longest = longest_series(rows, by)
    if longest <= DEFAULT_CHUNK_ROWS:
        # Both values use the same order, so that the rows are sorted once.
        group = Window.partitionBy(*by).orderBy(*order)
        n = F.count(F.lit(1)).over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        pos = F.row_number().over(group) - 1
        placed = rows.withColumn(LEN, n).withColumn(POS, pos)
    else:
        cut_of = F.floor(F.col(LEN).cast("double") * F.lit(float(frac_train)))
        placed = positions(rows, by, order, cuts=[cut_of, cut_of + gap])
    cut = F.floor(F.col(LEN).cast("double") * F.lit(float(frac_train)))
    split = F.when(F.col(POS) < cut, "train").when(F.col(POS) >= cut + gap, "test")
    out = placed.withColumn("split", split).drop(POS, LEN)
    return out.where(F.col("split").isNotNull()) if gap else out


def min_rows_gate(
    clean: DataFrame,
    features: DataFrame,
    long_rows: DataFrame,
    min_clean: int = 100,
    min_features: int = 100,
    min_long: int = 50,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Per ticker size gate before feature building and training.

    Failing tickers stay in the output with ``passed`` false.
    """
    c = clean.groupBy("ticker").agg(F.count(F.lit(1)).alias("clean_rows"))
    f = features.groupBy("ticker").agg(F.count("date").alias("feature_rows"))
    lr = long_rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("long_rows"))
    base = tickers if tickers is not None else clean.select("ticker").distinct()
    out = base.join(c, "ticker", "left").join(f, "ticker", "left").join(lr, "ticker", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "ticker",
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("feature_rows", zero).alias("feature_rows"),
        F.coalesce("long_rows", zero).alias("long_rows"),
    )
    return out.withColumn(
        "passed",
        (F.col("clean_rows") >= min_clean)
        & (F.col("feature_rows") >= min_features)
        & (F.col("long_rows") >= min_long),
    )


def expected_split_sizes(n: int, frac_train: float = 0.8) -> tuple[int, int]:
    """Train and test sizes of a series of ``n`` rows."""
    train = math.floor(n * frac_train)
    return train, n - train
