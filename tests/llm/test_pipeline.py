"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from barsmith.llm.jobs import run_repeated_passages
from barsmith.session import new_run_dir

DOCUMENTS = "doc_id long, text string, n_chars long"
rng = random.Random(7)


def sentence(n: int) -> str:
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], DOCUMENTS).repartition(3)


def test_near_duplicates_share_four_fifths_of_their_five_word_sequences(spark):
    text = sentence(300).split()
    near, far = list(text), list(text)
    near[20:290:45] = ["changed"] * 6
    far[20:290:30] = ["changed"] * 9
    docs = table(spark, [(1, " ".join(text)), (2, " ".join(near)), (3, " ".join(far)), (4, sentence(300))])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3, 4}


def test_rows_that_repeat_an_id(spark):
    passage, rest, other, last = sentence(60), sentence(40), sentence(20), sentence(90)
    rows = [(1, passage), (5, f"{rest} {passage}"), (5, f"{rest} {passage}"), (5, other), (6, passage), (6, last), (7, None), (7, None)]
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, passage), (5, rows[1][1]), (5, other), (6, last), (7, "")])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    left = [(1, passage), (5, f"{rest} "), (5, f"{rest} "), (5, other), (6, last), (7, ""), (7, "")]
    assert sorted((r.doc_id, r.text or "") for r in cut.collect()) == sorted(left)
    path = new_run_dir(spark, "repeated-ids")
    docs.write.parquet(f"{path}/documents.parquet")
    found = run_repeated_passages(spark, path).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 60, 0), (5, 20, 0), (5, 100, 60), (5, 100, 60), (6, 60, 60), (6, 90, 0), (7, 0, 0), (7, 0, 0)]


def test_whole_pipeline(spark):
    """Made-up corpus: an insult, a near copy, a shared passage, a benchmark passage, odd rows, and columns named like helpers."""
    insult, item, passage = "you stupid worthless idiot shut up", sentence(40), sentence(60)
    clean = [sentence(50) for _ in range(60)]
    original = sentence(300).split()
    near = [*original[:150], "changed", *original[151:]]
    rows = list(enumerate(clean)) + [(100 + i, f"{sentence(8)} {insult} {sentence(8)} {insult}") for i in range(60)]
    rows += [(200, " ".join(original)), (201, " ".join(near)), (202, f"{sentence(30)} {item} {sentence(30)}"), (203, passage), (204, f"{sentence(30)}\n{passage}")]
    rows += [(205, None), (206, ""), (207, sentence(50)), (207, f"{insult} {sentence(6)} {insult} {insult}")]
    path = new_run_dir(spark, "whole-pipeline")
    docs = spark.createDataFrame([(i, t, len(t or ""), 7, "clash") for i, t in rows], "doc_id long, text string, n_chars long, row int, kept string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(100 <= i < 200)) for i, _ in rows if i < 150], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    found = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, path).collect()}
    assert set(found) == {*range(60), 200, 203, 204, 205, 206, 207}
    assert found[205] == found[206] == 0 and found[204] < found[203]
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert [(r.row, r.kept) for r in kept.where("doc_id = 207").collect()] == [(7, "clash")]


def test_an_empty_corpus(spark):
    path = new_run_dir(spark, "empty-corpus")
    for name, columns in (("documents", DOCUMENTS), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
