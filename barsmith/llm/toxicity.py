"""Toxicity scores from a small convolutional text classifier.

Words are hashed into an embedding table.  Filters of several widths slide
over them, each keeps its strongest response in the text, and a logistic
output weighs these.  The model is fitted in numpy on a bounded sample; every
text is then scored whole.  Decision thresholds are calibrated for each
language, which is recognised from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.labelled import MOST_ROWS, labelled_sample
from barsmith.llm.words import NOT_ALPHANUMERIC, find_words, slices

TABLE_BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4

COMMON_WORDS = {
    "en": "the and of to is that with was for",
    "de": "der die und das ist nicht den mit ein von",
    "fr": "le la les des est et une dans pour du",
    "es": "el los las que es una por con del y",
}
"""Frequent words that tell the languages apart."""


def _languages() -> tuple[np.ndarray, np.ndarray]:
    hashes = [(h, i) for i, text in enumerate(COMMON_WORDS.values()) for h in find_words(pa.array([text]), NOT_ALPHANUMERIC).hash]
    hashes.sort()
    return np.array([h for h, _ in hashes], np.uint64), np.array([i for _, i in hashes])


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of all words, each text followed by empty slots for the widest filter; text starts; languages."""
    words = find_words(column, NOT_ALPHANUMERIC, fold_case=True)
    pad = max(WIDTHS)
    first = words.first + pad * np.arange(len(words.first))
    slots = np.zeros(first[-1], np.int32)
    slots[np.arange(len(words.hash)) + pad * words.text_of()] = 1 + (words.hash % np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32)
    known, language = _languages()
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    hit = known[at] == words.hash
    votes = np.zeros((len(column), len(COMMON_WORDS)), np.int64)
    np.add.at(votes, (words.text_of()[hit], language[at[hit]]), 1)
    return slots, first, np.where(votes.any(1), votes.argmax(1), len(COMMON_WORDS))


@dataclass
class TextCnn:
    """Weights of the classifier, and one threshold for each language and for unrecognised texts."""

    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def responses(self, slots: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place where it fits; one array for each width."""
        embedded = self.table[slots]
        out = []
        for k, width in enumerate(WIDTHS):
            places = len(slots) - width + 1
            out.append(sum(embedded[j : j + places] @ self.filters[k][j] for j in range(width)) + self.bias[k])
        return out

    def logits(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        total = np.full(len(first) - 1, self.shift)
        for k, response in enumerate(self.responses(slots)):
            response[(first[1:-1, None] - np.arange(1, WIDTHS[k])).ravel()] = -np.inf  # places that reach into the next text
            total += np.maximum(np.maximum.reduceat(response, first[:-1], axis=0), 0) @ self.out[k]
        return total

    def scores(self, column: pa.Array) -> np.ndarray:
        slots, first, language = _slots(column)
        return 1 / (1 + np.exp(-np.clip(self.logits(slots, first) - self.thresholds[language], -30, 30)))


def _start(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """A model whose first embedding dimension says how often a word occurs in texts labelled 1 beyond chance."""
    seen, hits = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    for slots, label in zip(texts, labels, strict=True):
        distinct = np.unique(slots)
        seen[distinct] += 1
        hits[distinct] += label
    rate = labels.mean()
    table = rng.normal(0, 0.05, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32)
    table[:, 0] = np.clip((hits - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1) / 4, -2, 2)
    table[0] = 0
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for width in filters:
        width[0, 0] += 1
    return TextCnn(table, filters, np.zeros((len(WIDTHS), FILTERS), np.float32), np.full((len(WIDTHS), FILTERS), 0.2, np.float32), shift=-1.0)


def _learn(model: TextCnn, slots: np.ndarray, label: int, rate: float) -> None:
    """One gradient step on one text; only the places that won the pooling move."""
    responses = model.responses(slots)
    places = [r.argmax(0) for r in responses]
    pooled = [np.maximum(r.max(0), 0) for r in responses]
    logit = model.shift + sum(float(p @ o) for p, o in zip(pooled, model.out, strict=True))
    step = rate * (label - 1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    model.shift += step
    for k, width in enumerate(WIDTHS):
        push = (step * model.out[k] * (pooled[k] > 0)).astype(np.float32)
        model.out[k] += step * pooled[k]
        model.bias[k] += push
        for j in range(width):
            at = slots[places[k] + j]
            before = model.table[at]
            np.add.at(model.table, at, push[:, None] * model.filters[k][j].T)
            model.filters[k][j] += before.T * push
    model.table[0] = 0


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """Cut with the fewest errors; in the middle of the gap between the two neighbours."""
    order = np.argsort(logits)
    errors = np.concatenate([[0], np.cumsum(np.where(labels[order] == 1, 1, -1))])
    best = int(errors.argmin())
    edges = np.concatenate([[logits[order[0]] - 2], logits[order], [logits[order[-1]] + 2]])
    return float((edges[best] + edges[best + 1]) / 2)


def fit(sample: pa.Table, epochs: int = EPOCHS, seed: int = 7) -> TextCnn:
    """Fit on four fifths of the sample and calibrate the thresholds on the rest.

    ``features`` of a row are its language followed by its table slots.  A
    language with fewer than ten labelled texts of either kind in the
    calibration part gets the threshold of all texts.  Without both labels the
    model scores every text by the share of label 1.
    """
    labels = np.array(sample["label"].to_pylist(), np.int64)
    rows = [row.values.to_numpy(zero_copy_only=False) for row in sample["features"]]
    rng = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        model = _start([np.zeros(max(WIDTHS), np.int32)] * 2, np.array([0, 1]), rng)
        model.out[:] = 0
        model.shift = 2.0 if len(labels) and labels[0] else -2.0
        return model
    texts, languages = [r[1:] for r in rows], np.array([r[0] for r in rows])
    held = rng.random(len(texts)) < 0.2
    train = np.flatnonzero(~held)
    model = _start([texts[i] for i in train], labels[train], rng)
    for epoch in range(epochs):
        for i in rng.permutation(train):
            _learn(model, texts[i], labels[i], 0.05 / (1 + epoch))
    check = np.flatnonzero(held) if len(set(labels[held].tolist())) == 2 else np.arange(len(texts))
    first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in check])])
    logits = model.logits(np.concatenate([texts[i] for i in check]), first)
    model.thresholds[:] = _threshold(logits, labels[check])
    for language in range(len(COMMON_WORDS)):
        own = languages[check] == language
        if min((labels[check][own] == 1).sum(), (labels[check][own] == 0).sum()) >= 10:
            model.thresholds[language] = _threshold(logits[own], labels[check][own])
    return model


def _features(column: pa.Array) -> pa.Array:
    slots, first, language = _slots(column)
    return pa.array([np.concatenate([[language[i]], slots[first[i] : first[i + 1]]]).astype(np.int32) for i in range(len(column))], pa.list_(pa.int32()))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = MOST_ROWS,
    doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> DataFrame:
    """``score`` between 0 and 1 of every document, 0.5 and more meaning toxic.

    Fitted on at most ``rows`` labelled documents that meet ``learn_from``.
    Only the text enters the score.  Null and empty texts are scored like a
    text without telling words.  Repeated rows are scored each.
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
