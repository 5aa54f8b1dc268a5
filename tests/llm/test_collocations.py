"""Phrase mining against a count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from barsmith.llm.collocations import find_collocations

rng = random.Random(3)


def brute_force(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [n for other, n in f.items() if len(other) == 3 and n >= least and phrase in (other[:2], other[1:])]
            if len(phrase) == 2 and any(100 * n >= 50 * a for n in longer):
                continue
            score, _, left, right = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def made_up_rows():
    words = [f"w{i}" for i in range(25)] + ["É", "漢字", "É-b", "NEW", "new", "york", "City"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), (None, "one"), ("xx", "solo " * 40), ("en", "a b. " * 3000), ("", "x y " * 12)]
    for lang in ("en", "de", None):
        for _ in range(60):
            rows.append((lang, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "\x0b"]) for _ in range(80)) + "new york city"))
    return rows + rows[-5:]


def test_collocations_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, "clash", 1) for i, row in enumerate(rows)], "doc_id long, lang string, text string, key string, n int").repartition(4)
    for least, most in ((10, 2000), (3, 40)):
        assert sorted(map(tuple, find_collocations(docs, least=least, most=most).collect())) == brute_force(rows, least, most)


def test_counts_beyond_64_bit_products(spark):
    """A million times the squares of counts above three million no longer fits 64 bits."""
    docs = spark.createDataFrame([("en", "ab cd;" * 500_000)] * 7, "lang string, text string")
    assert [tuple(r) for r in find_collocations(docs).collect()] == [("en", 1, "ab cd", 3_500_000, 3_500_000, 3_500_000, 7_000_000, 1_000_000)]


def test_no_rows(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
