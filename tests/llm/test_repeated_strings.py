"""Removal of repeated byte strings against a look at every window, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from barsmith.llm.repeated_strings import remove_repeated_strings

rng = random.Random(11)


def letters(n: int) -> str:
    return "".join(rng.choice("abcdefgh é漢\n") for _ in range(n))


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts(window):
    passage, page = letters(window), letters(3 * window)
    texts = [None, "", "short", "x" * (window - 1), "x" * window, "x" * (window + 1), "ab" * window, "line of junk\n" * 80, page, page, page + "!", "!" + page]
    texts += [letters(rng.randrange(200)) + passage + letters(rng.randrange(200)) for _ in range(6)]
    for _ in range(25):
        copy = list(page)
        for at in rng.sample(range(len(copy)), rng.randrange(1, 4)):
            copy[at] = "#"
        texts.append("".join(copy)[rng.randrange(90) :])
    texts += [page[: window // 2] + passage[:-1] + page[window // 2 :], passage + passage, letters(50) + passage[1:] + letters(50), "漢" * window]
    return texts + [letters(2 * window) for _ in range(5)]


@pytest.mark.parametrize(("window", "block"), [(400, 1 << 20), (400, 700), (128, 1 << 20)])
def test_removal_equals_brute_force(spark, window, block):
    texts = made_up_texts(window)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, name string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, window, block_bytes=block).collect()}
    assert found == dict(enumerate(brute_force(texts, window)))


def test_rows_that_repeat_an_id(spark):
    text, other = letters(900), letters(900)
    rows = spark.createDataFrame([(1, text), (1, text), (1, other), (2, other[200:] + "end"), (None, "x")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in remove_repeated_strings(rows).collect())
    assert found == sorted([(1, 0), (1, 0), (1, len(other[:200].encode())), (2, 3), (0, 1)])


def test_no_rows_and_too_short_a_window(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(empty).count() == 0
    with pytest.raises(ValueError, match="window"):
        remove_repeated_strings(empty, window=100)
