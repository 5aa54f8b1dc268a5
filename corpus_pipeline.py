"""Prepare a document corpus for language-model training, stage by stage.

Each stage gets the documents that the one before kept, as a table read back
from the shared folder.  All but the last return the columns of the documents
table; the last returns their token ids.  An empty table passes through all
stages, and columns that no stage knows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bpe import encode_documents
from barsmith.llm.contamination import find_contamination
from barsmith.llm.jobs import vocabulary_path
from barsmith.llm.repeated_passages import find_repeats, text_key
from barsmith.llm.similar_sets import similar_groups
from barsmith.llm.store import written
from barsmith.llm.toxicity import score_toxicity
from barsmith.sources.tables import read_table


ROW, TEXT_KEY, KEPT = (f"corpus_pipeline_{name}" for name in ("row", "text_key", "kept"))
"""Helper columns; the names leave any other column of the documents alone."""


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, a number of each document's own in the order of the ids; rows equal in id and text are kept once."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    ordered = docs.dropDuplicates(["doc_id", "text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier scores 0.5 or more.

    Each row is judged by its own text, also where ids repeat.  Null and empty
    texts have no telling words and stay.
    """
    rows = _numbered(docs)
    labels = read_table(spark, sf_dir, "labels").join(rows.select("doc_id", ROW), "doc_id")
    toxic = score_toxicity(rows, labels.select(ROW, "toxic"), doc_id=ROW).where("score >= 0.5").select(ROW)
    return rows.join(toxic, ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Near duplicates have 80 percent or more of their five-word sequences in
    common.  Null and empty texts are like no other and stay.
    """
    rows = _numbered(docs)
    others = similar_groups(rows, length=5, percent=80, doc_id=ROW).where(F.col("component_id") < F.col(ROW)).select(ROW)
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; documents that lose every word go.

    Documents without words have nothing to lose and stay.
    """
    changed, _ = find_repeats(docs.select("doc_id", "text"))
    changed = changed.select("doc_id", F.col("text_key").alias(TEXT_KEY), F.col("kept").alias(KEPT))
    left = docs.withColumn(TEXT_KEY, text_key(F.col("text"))).join(changed, ["doc_id", TEXT_KEY], "left")
    return left.where(F.col(KEPT).isNull() | (F.col(KEPT) != "")).withColumns({
        "text": F.coalesce(KEPT, "text"),
        "n_chars": F.when(F.col(KEPT).isNotNull(), F.char_length(KEPT).cast("long")).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark; null and empty texts contain none."""
    rows = _numbered(docs)
    found = find_contamination(rows, read_table(spark, sf_dir, "benchmark"), doc_id=ROW)
    return rows.join(found.where("n_hit > 0").select(ROW), ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
