"""Held-out accuracy of the text classifiers on the labelled documents."""

from __future__ import annotations

import pytest

from barsmith.llm import jobs
from barsmith.llm.quality_classifier import score_quality
from barsmith.llm.toxicity import score_toxicity


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.run_toxicity, "toxic", 0.9), (jobs.run_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    tables = f"{data_dir}/sf0.1"
    scored = job(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored[label]).mean() >= least


@pytest.mark.parametrize(("score", "label"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_without_labels_every_text_gets_a_score(spark, score, label):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "some words here")], "doc_id long, text string")
    rows = score(documents, spark.createDataFrame([], f"doc_id long, {label} int")).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
