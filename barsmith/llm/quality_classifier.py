"""Quality scores from n-gram indicators, scaled by naive Bayes ratios and weighed by a linear support vector machine.

Indicators are hashed n-grams of words and of word shapes (``Word!!`` has the
shape ``Aa!``).  Shapes carry what junk texts have in common when their words
do not repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.labelled import MOST_ROWS, labelled_sample
from barsmith.llm.words import find_words, mix, sequence_hashes, slices, span_hashes

INDICATOR_BITS = 20
ROUNDS = 12
COST = 0.1


def _shapes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each word's shape: runs of capitals, other letters, digits or the same sign count once."""
    kind = np.arange(256, dtype=np.uint64)
    kind[65:91], kind[97:123], kind[128:], kind[48:58] = 65, 97, 97, 48
    kinds = kind[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = kinds[1:] != kinds[:-1]
    fresh[start] = True
    at = np.concatenate([[0], np.cumsum(fresh)])
    return span_hashes(kinds[fresh], at[start], at[stop])


def _indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct indicators of each text, and where each text's begin."""
    words = find_words(column)
    text, ends = words.text_of().astype(np.uint64), words.ends()
    shapes = _shapes(words.data, words.start, words.stop)
    again = np.zeros(len(text), np.uint64)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    found = []
    for seed, (hashes, longest) in enumerate(((words.hash, 2), (mix(shapes + again), 3))):
        for n in range(1, longest + 1):
            grams = sequence_hashes(hashes, n, seed=10 * seed + n)
            whole = np.arange(len(grams)) + n <= ends[: len(grams)]
            found.append((text[: len(grams)][whole] << np.uint64(INDICATOR_BITS)) | (grams[whole] >> np.uint64(64 - INDICATOR_BITS)))
    keys = np.unique(np.concatenate(found))
    return (keys & np.uint64((1 << INDICATOR_BITS) - 1)).astype(np.int32), np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(INDICATOR_BITS))


@dataclass
class NaiveBayesSvm:
    """One weight for each indicator; a text's margin is divided by the root of its number of indicators."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0

    def margins(self, indicators: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[indicators])])
        return (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(1, np.diff(first))) + self.bias

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.margins(*_indicators(column)) - self.middle), -30, 30)))


def _ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Log ratio of how often each indicator occurs in texts of the two classes."""
    share = []
    for sign in (1, -1):
        count = np.ones(1 << INDICATOR_BITS)
        for i in np.flatnonzero(signs == sign):
            count[rows[i]] += 1
        share.append(count / ((signs == sign).sum() + 2))
    return np.log(share[0] / share[1])


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights of the scaled indicators, by dual coordinate descent.

    Each text has one dual variable between 0 and its cost.  The rarer class
    costs more, so that both classes weigh the same.
    """
    share = np.where(signs == 1, (signs == 1).mean(), (signs == -1).mean())
    most = cost / (2 * share)
    scaled = [ratios[row] / np.sqrt(max(1, len(row))) for row in rows]
    length = np.array([float(x @ x) + 1 for x in scaled])
    weights, bias, dual = np.zeros(1 << INDICATOR_BITS), 0.0, np.zeros(len(rows))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (float(weights[rows[i]] @ scaled[i]) + bias) - 1
            value = min(max(dual[i] - slack / length[i], 0.0), most[i])
            if step := (value - dual[i]) * signs[i]:
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i] = value
    return weights * ratios, bias


def fit(sample: pa.Table, cost: float = COST, rounds: int = ROUNDS, seed: int = 7) -> NaiveBayesSvm:
    """Fit on four fifths of the sample; the rest turns margins into scores.

    With one label only, every text gets nearly that label's score.
    """
    labels = np.array(sample["label"].to_pylist(), np.int64)
    if len(set(labels.tolist())) < 2:
        return NaiveBayesSvm(np.zeros(1 << INDICATOR_BITS), 3.0 if len(labels) == 0 or labels[0] else -3.0)
    rows = [row.values.to_numpy(zero_copy_only=False) for row in sample["features"]]
    signs = np.where(labels == 1, 1, -1)
    rng = np.random.default_rng(seed)
    held = rng.random(len(rows)) < 0.2
    train = np.flatnonzero(~held)
    own = [rows[i] for i in train]
    model = NaiveBayesSvm(*_descend(own, signs[train], _ratios(own, signs[train]), cost, rounds, rng))
    check = np.flatnonzero(held) if len(set(labels[held].tolist())) == 2 else np.arange(len(rows))
    margins = np.array([float(model.weights[rows[i]].sum()) / np.sqrt(max(1, len(rows[i]))) + model.bias for i in check])
    order = np.argsort(margins)
    errors = np.concatenate([[0], np.cumsum(np.where(labels[check][order] == 1, 1, -1))])
    least = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[margins[order[0]] - 1], margins[order], [margins[order[-1]] + 1]])
    model.middle = float((edges[least[0]] + edges[least[-1] + 1]) / 2)
    model.slope = 2 / max(1e-6, float(np.abs(margins - model.middle).mean()))
    return model


def _features(column: pa.Array) -> pa.Array:
    indicators, first = _indicators(column)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(indicators))


def score_quality(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = MOST_ROWS,
    doc_id: str = "doc_id", text: str = "text", label: str = "quality",
) -> DataFrame:
    """``score`` between 0 and 1 of every document, 0.5 and more meaning good quality.

    Fitted on at most ``rows`` labelled documents that meet ``learn_from``.
    Only the text enters the score.  Null and empty texts have no indicators
    and get the score of the bias alone.  Repeated rows are scored each.
    """
    learn_from = F.lit(True) if learn_from is None else learn_from
    model = fit(labelled_sample(documents, labels, label, learn_from, _features, rows, doc_id, text))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.scores(batch.column("text")))], ["id", "score"])

    return (
        documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
        .mapInArrow(score, "id long, score double")
        .withColumnRenamed("id", doc_id)
    )
