"""Corpus operators against brute force on small made-up rows, with odd ones among them."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from barsmith.llm import bpe, contamination, host_reputation, quality_rules, repeated_passages, similar_sets, token_files, warc
from barsmith.llm.jobs import URL_RULES, vocabulary_path
from barsmith.session import new_run_dir

DOCUMENTS = "doc_id long, text string, signature string, n long"
rng = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def sentence(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


PASSAGE, LONG = sentence(60), sentence(30000)
NEAR = sentence(300)
TEXTS = [
    None, "", " \n\t ", "one", "one two", "one two", PASSAGE, PASSAGE, sentence(40) + " " + PASSAGE, PASSAGE + "\n" + sentence(40), LONG,
    "again " * 50, "again " * 50 + "end", NEAR, NEAR.rsplit(" ", 2)[0] + " changed words", NEAR.upper(), "Ünïcödé 漢字 🙂 " * 6, sentence(25), "<|endoftext|> x",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def words(text: str | None) -> list[str]:
    return (text or "").split()


def without(text: str, keep: list[bool]) -> str:
    """The text without the words that are not kept and the white space among them."""
    out, end, before = "", 0, True
    for word, kept in zip(re.finditer(r"\S+", text, re.ASCII), keep, strict=True):
        if kept or before:
            out += text[end : word.start()]
        out += word[0] if kept else ""
        end, before = word.end(), kept
    return out + text[end:] if any(keep) else ""


def test_repeated_passages_are_cut_from_later_documents(documents):
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(TEXTS):
        own = words(text)
        keep = [True] * len(own)
        for at in range(len(own) - 12):
            if first.setdefault(tuple(own[at : at + 13]), i) < i:
                keep[at : at + 13] = [False] * 13
        if not all(keep):
            expected[i] = (keep.count(False), without(text, keep))
    changed, sizes = repeated_passages.find_repeats(documents)
    assert {r.doc_id: (r.n_removed, r.kept) for r in changed.collect()} == expected
    assert {r.doc_id: r.n_words for r in sizes.collect()} == {i: len(words(t)) for i, t in enumerate(TEXTS)}


def test_white_space_around_a_cut_stays(spark):
    rows = [(1, PASSAGE), (2, f"def f():\n\tpass\n\n{PASSAGE}\n    indented  é\r\nend\n"), (3, f" {PASSAGE}\n")]
    changed, _ = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in changed.collect()} == {2: "def f():\n\tpass\n\n\n    indented  é\r\nend\n", 3: ""}


def test_similar_groups_equal_all_pairs(documents):
    sets = []
    for text in TEXTS:
        own = words((text or "").lower())
        sets.append({tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [71, 80, 95])
def test_no_link_is_lost_between_edited_copies(spark, percent):
    texts = []
    for _ in range(40):
        own = sentence(rng.choice([8, 30, 90, 260])).split()
        for _ in range(5):
            copy = list(own)
            for at in rng.sample(range(len(own)), rng.randrange(1 + len(own) // 12)):
                copy[at] = rng.choice(VOCABULARY)
            texts.append(copy[: len(copy) - rng.randrange(1 + len(own) // 10)])
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    group = list(range(len(sets)))
    links = [(a, b) for a in group for b in group if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(8):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = similar_sets.similar_groups(documents, length=5, percent=percent).collect()
    assert len(links) > 20 and {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_too_low_a_similarity_is_refused(documents):
    with pytest.raises(ValueError, match="percent"):
        similar_sets.similar_groups(documents, percent=70)


def test_contamination_covers_windows_and_short_items(spark, documents):
    items = [(1, " ".join(words(PASSAGE)[5:20])), (2, "one, TWO"), (3, None), (None, "漢字"), (4, "one, TWO"), (5, "not there at all")]
    found = contamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(TEXTS)
    assert [i for i, r in rows.items() if "1" in r["items"]] and all(rows[i].n_hit == 15 for i in (6, 7, 8, 9))
    assert sorted(rows[4]["items"]) == ["2", "4"] and rows[4].n_hit == 2 and rows[3].n_hit == 0
    assert rows[16].n_hit == 6 and rows[16]["items"] == []
    assert (rows[0].n_words, rows[0].n_hit) == (0, 0)


def test_token_ids_equal_the_library(spark, documents):
    library = Tokenizer.from_file(vocabulary_path())
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in bpe.encode_documents(documents, vocabulary_path()).collect()} == expected
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(documents, vocabulary_path(), 2, path)
    stored = {r.doc_id: (r.start, r.n_tokens) for r in token_files.read_token_files(spark, path).collect()}
    at = 0
    for i in range(len(TEXTS)):
        assert stored[i] == (at, len(expected[i]) + 1)
        at += len(expected[i]) + 1


def test_archive_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "x\r\ny", None), (4, "", ""), (5, "http://b/", "é" * 200_000), (5, "http://b/", "é" * 200_000)]
    path = new_run_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in warc.read_archive(spark, path).collect())
    assert rows == [(1, 4, "revisit", 2), (2, 4, "response", 0), (3, 0, "revisit", 4), (4, 0, "response", 0), (5, 400_000, "response", 0), (5, 400_000, "response", 0)]


def test_url_rules(spark):
    urls = ["http://A.example.com/en/1?q", "https://www.example.com/en/", "http://x.net/es/2", "http://x.net", "nothing", None, "http://x.org/#a"]
    rows = host_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES)
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows.collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/"), 1: ("www.example.com", "/en/", "www.example.com/en/"), 2: ("x.net", "/es/2", "net/es/"),
        3: ("x.net", "", None), 4: ("", "", None), 5: ("", "", None), 6: ("x.org", "/", None),
    }


def test_hosts_are_judged_by_all_their_pages(spark):
    urls = [f"http://mixed.net/{'es' if i < 20 else 'de'}/{i}" for i in range(60)] + [f"http://bad.net/{'es' if i < 400 else 'de'}/{i}" for i in range(404)]
    rows = host_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES)
    found = {(r.host, r.rule, r.verdict) for r in rows.collect()}
    assert found == {("mixed.net", "net/es/", "block"), ("mixed.net", None, "allow"), ("bad.net", "net/es/", "block"), ("bad.net", None, "block")}


def test_quality_measures(documents):
    rows = {r.doc_id: r for r in quality_rules.measure(documents.select("doc_id", "text")).collect()}
    assert (rows[11].n_words, rows[11].n_repeat_words, rows[11].word_chars) == (50, 50, 250)
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[0].n_dup_lines) == (0, 0, 0)
    assert rows[18].n_symbols == 4 and rows[10].n_words == 30000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_contamination(empty, items).count() == 0
    assert similar_sets.similar_groups(empty).count() == 0
    assert all(table.count() == 0 for table in repeated_passages.find_repeats(empty))
    assert quality_rules.apply_rules(empty.withColumnRenamed("signature", "source")).count() == 0
    assert host_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0
    assert bpe.encode_documents(empty, vocabulary_path()).count() == 0
