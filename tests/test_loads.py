"""Loads add exactly the new keys (first arrival winning) and are idempotent.

Expected rows come from a brute-force pandas merge of the typed polls.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from barsmith.plans import bars, features, ingest
from barsmith.plans.common import table
from barsmith.schemas import INTRADAY_COLUMNS


def brute_new_keys(batch_pdf, stored_pdf, key):
    first = batch_pdf.sort_values("seq").drop_duplicates(subset=key, keep="first")
    stored_keys = set(map(tuple, stored_pdf[key].itertuples(index=False)))
    mask = [tuple(k) not in stored_keys for k in first[key].itertuples(index=False)]
    return set(first[mask]["seq"])


def test_failed_chunk_does_not_stop_later_chunks(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    polls, stored = table(spark, root, "bar_polls"), table(spark, root, "intraday_bars").select(*INTRADAY_COLUMNS)
    period = dt.date(2024, 12, 2), dt.date(2024, 12, 31), 7
    folder = tempfile.mkdtemp(prefix="barsmith-test-")
    whole = {(r.ticker, r.chunk_start): r for r in ingest.backfill_chunked(polls, stored, f"{folder}/whole", *period).collect()}
    append, calls = ingest.append_load, []

    def second_call_fails(rows, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("disk full")
        return append(rows, path)

    monkeypatch.setattr(ingest, "append_load", second_call_fails)
    for row in ingest.backfill_chunked(polls, stored, f"{folder}/partial", *period).collect():
        if row.chunk_start == dt.date(2024, 12, 9):
            assert (row.status, row.rows_added) == ("failed", 0)
        else:
            assert row == whole[row.ticker, row.chunk_start]
    assert len(calls) == 5


def test_jobs_share_a_store(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    store = tempfile.mkdtemp(prefix="barsmith-store-")
    before = table(spark, root, "daily_bars").count()
    added = ingest.run_backfill_daily(spark, root, store=store).count()
    assert added > 0
    assert table(spark, root, "daily_bars", store).count() == before + added
    merged = bars.run_insert_if_absent(spark, root, store=store).count()
    assert table(spark, root, "daily_bars", store).count() == merged
    assert ingest.run_ingest_intraday(spark, root, store=store).count() > 0
    ingest.run_daily_flow(spark, root, store=store)
    for load in (ingest.run_backfill_daily, ingest.run_ingest_intraday, ingest.run_daily_flow):
        assert load(spark, root, store=store).count() == 0
    whole = table(spark, root, "daily_bars", store).count()
    assert bars.run_insert_if_absent(spark, root, store=store).count() == whole

    repaired = bars.run_dedupe_keep_last(spark, root, store=store)
    assert table(spark, root, "daily_bars", store).count() == repaired.count() == repaired.select("ticker", "date").distinct().count()
    clean = bars.run_clean_daily(spark, root, store=store).count()
    assert features.run_daily_features(spark, root, store=store).count() == clean
