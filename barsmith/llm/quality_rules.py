"""Text quality rules per document, with a verdict on each host from all its documents.

Everything here is DataFrame expressions.  A host's failure rate is shrunk
towards the rate of all hosts by a beta prior whose strength is fitted to the
spread between hosts, so that a host with few documents is not condemned by
one or two failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.shrinkage import lower_bound, prior_strength
from barsmith.llm.store import written

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WORST_HOST_RATE = 0.5
CONFIDENCE = 0.99

_SPACE = r"[\x20\x09-\x0D]+"


def _covered(starts: Column, width: int) -> Column:
    """How many positions runs of ``width`` from the sorted ``starts`` cover together."""
    gap = F.transform(starts, lambda at, i: F.coalesce(F.least(F.lit(width), F.get(starts, i + 1) - at), F.lit(width)))
    return F.aggregate(gap, F.lit(0).cast("long"), lambda total, n: total + n)


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of windows twice as long: each joined with the one ``step`` places on.

    The last places hold shorter windows, joined with nothing.
    """
    return F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.greatest(F.lit(1), F.size(hashes))), lambda a, b: F.xxhash64(a, b))


def _repeats(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def _without_spaces(text: Column) -> Column:
    for space in " \t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules judge to each row of ``documents``.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (their
    characters), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words inside a window of eight words that the text has twice or more).  Null texts have no words; all measures are then 0.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    named = documents.withColumns({"_text": value})
    split = named.withColumns({
        "_words": F.array_remove(F.split("_text", _SPACE), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
    })
    hashed = split.withColumns({
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(_without_spaces(F.col("_text"))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    pairs = hashed.withColumn("_pairs", _joined(F.col("_hashes"), 1))
    fours = pairs.withColumn("_fours", _joined(F.col("_pairs"), 2))
    eights = fours.withColumn("_eights", F.when(
        _repeats(F.col("_fours")) & (F.col("n_words") > WINDOW_WORDS),
        F.slice(_joined(F.col("_fours"), 4), F.lit(1), (F.col("n_words") - WINDOW_WORDS + 1).cast("int")),
    ))
    # Hash and position share one number, so that sorting brings equal windows together.
    place = F.col("n_words")
    ordered = eights.withColumn("_sorted", F.when(
        _repeats(F.col("_eights")),
        F.sort_array(F.transform("_eights", lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), place) + i)),
    ))
    window = lambda key: F.get("_eights", F.pmod(key, place).cast("int"))
    again = F.filter("_sorted", lambda key, i: window(F.get("_sorted", i + 1)).eqNullSafe(window(key)) | window(F.get("_sorted", i - 1)).eqNullSafe(window(key)))
    found = ordered.withColumn("_again", F.sort_array(F.transform(again, lambda key: F.pmod(key, place))))
    return found.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_again"), WINDOW_WORDS), F.lit(0)).cast("long")).drop(
        "_text", "_words", "_lines", "_hashes", "_pairs", "_fours", "_eights", "_sorted", "_again"
    )


def judge_hosts(measured: DataFrame, failed: Column, host: str = "source", worst: float = WORST_HOST_RATE, confidence: float = CONFIDENCE) -> DataFrame:
    """Add ``host_rejected``: surely more than ``worst`` of the host's documents fail.

    Failures are counted per host before anything is shuffled.  Rows without a
    host share one, the null host.
    """
    key = F.coalesce(F.concat(F.lit("h"), F.col(host)), F.lit(""))
    rows = measured.withColumn("_host", key)
    hosts = rows.groupBy("_host").agg(F.count("*").alias("n"), F.sum(failed.cast("int")).alias("k"))
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    hosts = hosts.withColumn("expected", F.lit(k / n if n else 0.0))
    verdicts = hosts.select("_host", (lower_bound(prior_strength(hosts), confidence) > worst).alias("host_rejected"))
    return rows.join(verdicts, "_host").drop("_host")


def apply_rules(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    A document fails by itself if it has fewer than 20 words or if more than
    30 percent of its words lie in repeated windows (``base_failed``).  It is
    ``kept`` if it does not fail and its host is not rejected.  The measures
    are written once and read for both the host counts and the result.
    """
    rows = measure(documents.select(F.col(doc_id), F.col(text), F.col(host).cast("string").alias("_source")), text).drop(text)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    table = written(rows.withColumn("base_failed", failed), "quality-rules")
    return judge_hosts(table, F.col("base_failed"), "_source").withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")).drop("_source")
