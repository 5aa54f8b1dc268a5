"""Bounded samples of labelled documents for fitting text classifiers on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 6000
"""Rows that a classifier is fitted on at most."""


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    learn_from: Column,
    features: Callable[[pa.Array], pa.Array],
    rows: int = MOST_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> pa.Table:
    """``features`` (lists of integers) and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    The ids are drawn from ``labels`` in hash order, so the sample is spread
    evenly and does not change between runs.  ``learn_from`` is a condition on
    ``doc_id`` that holds back other rows.  Rows without a label are left out;
    a document labelled both ways counts as labelled 1.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & learn_from)
        .groupBy(F.col(doc_id).alias("id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), features(batch.column("text")), batch.column("label")], ["id", "features", "label"])

    found = texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
    return found.mapInArrow(extract, "id long, features array<int>, label int").toArrow().sort_by("id")
