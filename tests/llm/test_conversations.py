"""Conversation repair against a cheapest-path search, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from barsmith.llm import conversations
from barsmith.llm.conversations import repair_conversations

rng = random.Random(2)
TURNS = "conv_id long, turn long, role string, text string, position string"


def cheapest(rows):
    """Cost and edits of the best repair: rows one by one, from every point of the pattern."""
    after = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}

    def insert(best):
        for _ in range(4):
            for p, (cost, edits) in list(best.items()):
                for role, q in after[p].items():
                    if role != "s":
                        best[q] = min(best.get(q, (99999, "")), (cost + 3, edits + "I"))
        return best

    best = insert({0: (0, "")})
    for initial, fault in rows:
        step = {}
        for p, (cost, edits) in best.items():
            options = [(p, 4, "D")]
            if fault in (None, "truncated"):
                more = 3 * (fault == "truncated")
                options += [(q, more, "K") for role, q in after[p].items() if role == initial]
                options += [(q, more + 3, "R") for role, q in after[p].items() if role != "s"]
            for q, price, edit in options:
                step[q] = min(step.get(q, (99999, "")), (cost + price, edits + edit))
        best = insert(step)
    return min(best[p] for p in (0, 3) if p in best)


def expected(turns):
    seen, rows = set(), []
    for _, role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role[:1], fault))
    cost, audit = cheapest(rows)
    out, at = [], 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else turns[at][1:]
        at += edit != "I"
        if edit != "D":
            opened = bool(out) and out[0].startswith("s")
            out.append((role if edit == "K" else ("user", "assistant")[(len(out) - opened) % 2]) + ":" + text)
    numbers = {t for t, _, _ in turns if t is not None}
    faults = [sum(f == name for _, f in rows) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def made_up_conversations():
    """Damaged chats: any order of roles, blank, repeated and cut-off turns, missing numbers."""
    texts = ["Hello.", "Yes!", "Why? \n", "cut off", "", " \t", None, "No.", "é", "…"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "agent"]
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 4, 8, 12])):
            number = rng.choice([turn, turn, turn, turn + 5, None])
            rows += [(conv, number, rng.choice(roles), rng.choice(texts))] * rng.choice([1, 1, 1, 2])
    rows += [(200, i, ("user", "assistant")[i % 2] if i % 97 else "tool", f"Turn {i}.") for i in range(1500)]
    return rows + [(None, 0, "system", "One."), (None, 1, "user", "Two.")]


def check(spark):
    rows = made_up_conversations()
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn, role or "", text or ""))
    wanted = {conv: expected(sorted(g, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))) for conv, g in groups.items()}
    report, repaired = repair_conversations(spark.createDataFrame([(*r, "clash") for r in rows], TURNS).repartition(4))
    last = {}
    for row in repaired.orderBy("position").collect():
        last[row.conv_id] = row.digest
    assert {r.conv_id: (*r[1:], last.get(r.conv_id)) for r in report.collect()} == wanted


def test_repairs_equal_the_cheapest_path(spark):
    check(spark)


def test_conversations_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 3)
    check(spark)


def test_no_turns(spark):
    assert [table.count() for table in repair_conversations(spark.createDataFrame([], TURNS))] == [0, 0]
