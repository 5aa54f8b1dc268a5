"""Look up a job function by its name across the job modules."""

from __future__ import annotations

from barsmith.plans import backtest, bars, evaluation, features, history, ingest, models, monitoring, nightly, per_ticker, refresh, register, repairs, streams

JOB_MODULES = [bars, features, refresh, ingest, streams, evaluation, models, monitoring, nightly, register, repairs, history, per_ticker, backtest]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)
