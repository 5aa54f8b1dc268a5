"""Large intermediate tables go as soon as nothing reads them; the texts are made up for the test."""

from __future__ import annotations

import glob

from barsmith.llm.collocations import find_collocations
from barsmith.llm.repeated_passages import find_repeats
from barsmith.llm.similar_sets import similar_groups
from barsmith.session import shared_dir


def _tables(spark, label):
    return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/barsmith-runs/{label}-*"))


def test_spent_tables_are_removed(spark):
    words = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(i, "en", words if i < 12 else f"{words} more {i}") for i in range(14)], "doc_id long, lang string, text string")
    labels = ("set-profiles", "set-hubs", "passage-symbols", "passage-suspects", "phrase-lists")
    before = {label: _tables(spark, label) for label in labels}
    assert {r.component_id for r in similar_groups(docs).collect()} == {0}
    changed, sizes = find_repeats(docs)
    assert changed.count() == 13 and sizes.count() == 14
    assert find_collocations(docs).count() > 0
    assert {label: _tables(spark, label) for label in labels} == before
