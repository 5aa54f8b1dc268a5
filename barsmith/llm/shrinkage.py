"""Failure rates of groups, shrunk towards an expected rate by a fitted beta prior."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prior_strength(groups: DataFrame, trials: str = "n", failures: str = "k", expected: str = "expected") -> float:
    """How many trials the expected rate is worth, from the spread of the groups around it.

    A beta-binomial count has the variance ``n p (1 - p) (1 + (n - 1) r)`` with
    ``r = 1 / (strength + 1)``; ``r`` is fitted by moments over all groups.
    Groups no more spread out than chance get a very strong prior.
    """
    n, k, p = F.col(trials), F.col(failures), F.col(expected)
    noise = n * p * (1 - p)
    spread, chance, room = groups.agg(F.sum((k - n * p) ** 2), F.sum(noise), F.sum(noise * (n - 1))).first()
    if not room:
        return 1.0
    share = min(max((spread - chance) / room, 1e-6), 0.999)
    return 1 / share - 1


def shrunk(strength: float, trials: str = "n", failures: str = "k", expected: str = "expected") -> Column:
    """Posterior mean rate of a group."""
    return (F.lit(strength) * F.col(expected) + F.col(failures)) / (F.lit(strength) + F.col(trials))


def variance(strength: float, trials: str = "n", failures: str = "k", expected: str = "expected", doubt: str | None = None) -> Column:
    """Posterior variance of a group's rate.

    ``doubt`` is the variance of the expected rate itself; the fewer trials a
    group has, the more of it remains.
    """
    mean, total = shrunk(strength, trials, failures, expected), F.lit(strength) + F.col(trials)
    own = mean * (1 - mean) / (total + 1)
    return own + (F.lit(strength) / total) ** 2 * F.col(doubt) if doubt else own


def lower_bound(strength: float, confidence: float, trials: str = "n", failures: str = "k", expected: str = "expected", doubt: str | None = None) -> Column:
    """Rate that the group exceeds with the given confidence, by the posterior's mean and deviation."""
    deviation = F.sqrt(variance(strength, trials, failures, expected, doubt))
    return shrunk(strength, trials, failures, expected) - NormalDist().inv_cdf(confidence) * deviation
