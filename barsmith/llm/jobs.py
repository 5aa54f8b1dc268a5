"""Jobs over a folder of tables: each ``run_<name>(spark, tables_dir)`` applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bpe import round_trip
from barsmith.llm.collocations import find_collocations
from barsmith.llm.contamination import find_contamination
from barsmith.llm.host_reputation import judge_urls
from barsmith.llm.quality_classifier import score_quality
from barsmith.llm.quality_rules import apply_rules
from barsmith.llm.repeated_passages import find_repeats, joined_words
from barsmith.llm.repeated_strings import remove_repeated_strings
from barsmith.llm.similar_sets import similar_groups
from barsmith.llm.token_files import read_token_files, write_token_files
from barsmith.llm.toxicity import score_toxicity
from barsmith.llm.warc import read_archive, write_archive
from barsmith.session import new_run_dir
from barsmith.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labels."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return _predicted(score_toxicity(documents, labels, _fold(5) != 0), _fold(5) == 0)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return _predicted(score_quality(documents, labels, _fold(3) != 1), _fold(3) == 1)


def run_host_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it; its source counts as host."""
    return apply_rules(read_table(spark, tables_dir, "documents")).drop("host_rejected")


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words and which items of the benchmark it contains."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip(read_table(spark, tables_dir, "documents"), vocabulary_path())


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, then read each document's place and checksum from the files."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), vocabulary_path(), END_OF_DOCUMENT, path)
    return read_token_files(spark, path)


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, then read every record back from the archive."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path)


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates that every document belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    changed, sizes = find_repeats(read_table(spark, tables_dir, "documents"))
    lost = changed.select("doc_id", "text_key", "n_removed", F.sha2(joined_words(F.col("kept")), 256).alias("left"))
    return sizes.join(lost, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("left", "digest").alias("kept_sha256")
    )


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, tables_dir, "documents"))


def run_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document loses to long strings that occur more than once, and a digest of the rest."""
    found = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
