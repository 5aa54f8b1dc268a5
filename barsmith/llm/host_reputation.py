"""Allow or block web pages by URL rules and, where no rule fits, by the reputation of their host.

A host's rate is the share of all its pages that a rule blocks.  Pages that no
rule fits count as not blocked: where only blocking rules exist, the pages
that rules decide say nothing about the others.  The rate is shrunk along the
name of the host: all hosts, public suffix, registered domain, host.  Each
level's rate and its uncertainty are the prior of the next, so a host with few
pages is judged much as its domain is, and is blocked only if that is known
well enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.shrinkage import lower_bound, prior_strength, shrunk, variance
from barsmith.llm.store import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
"""Labels that form a public suffix together with a two-letter country label, as in ``co.uk``."""

WORST_RATE = 0.8
CONFIDENCE = 0.95


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does.

    A rule is ``(host/path, verdict)``.  It fits its host and all subdomains
    if the page's path starts with the rule's path.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, decides in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(decides)).otherwise(verdict)
    return found, verdict


def _with_names(hosts: DataFrame) -> DataFrame:
    labels = F.split("host", r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVEL), F.lit(False))
    last = [F.substring_index("host", ".", -n) for n in (1, 2, 3)]
    return hosts.withColumns({"suffix": F.when(country, last[1]).otherwise(last[0]), "domain": F.when(country, last[2]).otherwise(last[1])})


def host_rates(outcomes: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Lower bound of each host's rate of blocked pages.

    ``outcomes`` has one row per host: ``host``, ``n`` pages and ``k`` blocked
    ones among them.
    """
    hosts = _with_names(outcomes)
    total = hosts.agg(F.sum("n"), F.sum("k")).first()
    overall = total[1] / total[0] if total[0] else 0.0
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]

    def as_prior(groups: DataFrame, *names: str) -> DataFrame:
        strength = prior_strength(groups)
        return groups.select(*names, shrunk(strength).alias("expected"), variance(strength, doubt="doubt").alias("doubt"))

    suffixes = hosts.groupBy("suffix").agg(*sums).withColumns({"expected": F.lit(overall), "doubt": F.lit(0.0)})
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(as_prior(suffixes, "suffix"), "suffix")
    hosts = hosts.join(as_prior(domains, "suffix", "domain"), ["suffix", "domain"])
    return hosts.select("host", lower_bound(prior_strength(hosts), confidence, doubt="doubt").alias("blocked_rate"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url", worst: float = WORST_RATE) -> DataFrame:
    """``host``, ``path``, deciding ``rule`` and ``verdict`` (allow or block) of every page.

    Where no rule fits, a page is blocked if its host surely has more than
    ``worst`` blocked pages.  Null URLs and those without ``://`` have an empty
    host and path; they form one host.  Where no rule blocks a page, all is allowed.
    """
    host, path = url_host(F.col(url).cast("string")), url_path(F.col(url).cast("string"))
    named = pages.select(page_id, host.alias("host"), path.alias("path"))
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    rows = named.withColumns({"rule": rule, "decided": decided})
    outcomes = rows.groupBy("host").agg(F.count("*").alias("n"), F.count(F.when(F.col("decided") == "block", 1)).alias("k"))
    rates = written(host_rates(written(outcomes, "host-outcomes")), "host-rates")
    judged = F.when(F.col("blocked_rate") > worst, "block").otherwise("allow")
    return rows.join(rates, "host").select(page_id, "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"))
