"""Repair damaged conversations at the least cost, by parsing them with a repair grammar.

A sound conversation is empty or an optional system turn followed by pairs of
a user and an assistant turn.  The grammar is in Chomsky normal form: a span of
turns that leads from one point of this pattern to another is either a single
edited turn or two such spans, one after the other.  Each cell keeps the
cheapest repair of its span, and cells are combined from short spans to long
ones.  Turns may be inserted around every span.

A conversation of any length is parsed in blocks of turns, so no task needs
all its texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.store import written

BLOCK_BITS = 12
"""Turns are parsed in blocks of at most two to this power."""

INSERT, DELETE, REROLE, TRUNCATED = 3, 4, 3, 3
"""Costs of the edits, and of keeping a turn whose text is cut off."""

_NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
"""Points of the pattern: start, after the system turn, after a user turn, after a pair."""

_SOUND = (0, 3)
_SPACES = " \t\n\v\f\r"

_SOUND_PAIRS = {"su", "ua", "au"}
_INITIALS = "suax"
"""Initials of roles; ``x`` is any other role."""

_CODES = {"": "suax", "truncated": "SUAX", "blank": "0123", "duplicate": "4567"}
"""One character for each fault and initial of a turn."""

Cells = tuple[tuple[tuple[int, str] | None, ...], ...]
"""For each point before and after a span, its cheapest repair: cost and initials of the edits."""


def _joined(left: Cells, right: Cells) -> Cells:
    """Cells of two spans, one after the other.

    Edits of equal cost for one span are never the start of one another, so
    the least text of both is made of the least texts of each.
    """
    return tuple(
        tuple(min(((a[0] + b[0], a[1] + b[1]) for a, b in zip(row, column, strict=True) if a and b), default=None) for column in zip(*right, strict=True))
        for row in left
    )


def _insertions() -> Cells:
    """Cheapest insertions that lead from one point to another without a turn."""
    cells = tuple(tuple((0, "") if p == q else (INSERT, "I") if q in (after.get("u"), after.get("a")) else None for q in range(4)) for p, after in enumerate(_NEXT))
    return _joined(_joined(cells, cells), cells)


INSERTIONS = _insertions()


@lru_cache(maxsize=32)
def _turn(code: str) -> Cells:
    """Cells of one turn, given its code."""
    edits: list[list] = [[(DELETE, "D") if p == q else None for q in range(4)] for p in range(4)]
    if not code.isdigit():
        extra = TRUNCATED if code.isupper() else 0
        for p, after in enumerate(_NEXT):
            for role, q in after.items():
                if role == code.lower():
                    edits[p][q] = (extra, "K")
                elif role != "s":
                    edits[p][q] = (extra + REROLE, "R")
    return _joined(_joined(INSERTIONS, tuple(map(tuple, edits))), INSERTIONS)


def _parse(codes: str) -> Cells:
    """Cells of a block of turns, from spans of one turn to spans of twice the length each time.

    Any point within a span divides it into two spans of the grammar, so one
    division gives the cheapest repair.
    """
    spans = [_turn(code) for code in codes]
    while len(spans) > 1:
        spans = [_joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


_parse_short = lru_cache(maxsize=1 << 14)(_parse)


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [(_parse_short if len(codes) <= 32 else _parse)(codes) for codes in batch.column("codes").to_pylist()]
        costs = [[cell and cell[0] for row in block for cell in row] for block in cells]
        edits = [[cell and cell[1] for row in block for cell in row] for block in cells]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.list_(pa.int64())), pa.array(edits, pa.list_(pa.string()))], [*batch.schema.names, "costs", "edits"])


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _report(blocks: list[dict], cost: int) -> list[int]:
    """Faults of a conversation whose blocks are given in order."""
    codes = "".join(block["codes"] for block in blocks)
    initials = codes.translate({ord(code): initial for kinds in _CODES.values() for code, initial in zip(kinds, _INITIALS, strict=True)})
    dated = [block for block in blocks if block["turns"]]
    shared = sum(a["last"] == b["least"] for a, b in zip(dated[:-1], dated[1:], strict=True))
    gaps = dated[-1]["last"] - dated[0]["least"] + 1 - sum(block["turns"] for block in dated) + shared if dated else 0
    faults = [sum(map(codes.count, _CODES[fault])) for fault in ("blank", "duplicate", "truncated")]
    return [gaps, *faults, sum(a + b not in _SOUND_PAIRS for a, b in zip(initials[:-1], initials[1:], strict=True)), cost]


def _best_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each conversation; every block gets the edits that are cheapest for the whole."""
    for batch in batches:
        reports, first, edits = [], [], []
        for blocks in batch.column("blocks").to_pylist():
            paths: list = [(0, "", ()), None, None, None]
            for block in blocks:
                paths = [
                    min(
                        (
                            (path[0] + block["costs"][4 * p + q], path[1] + block["edits"][4 * p + q], (*path[2], block["edits"][4 * p + q]))
                            for p, path in enumerate(paths)
                            if path and block["costs"][4 * p + q] is not None
                        ),
                        default=None,
                    )
                    for q in range(4)
                ]
            cost, _, chosen = min(paths[q] for q in _SOUND if paths[q])
            reports.append(_report(blocks, cost))
            first.append([block["first"] for block in blocks])
            edits.append(chosen)
        counts = [pa.array(column, pa.int64()) for column in zip(*reports, strict=True)] or [pa.array([], pa.int64())] * len(_REPORT)
        yield pa.RecordBatch.from_arrays([batch.column("conv"), *counts, pa.array(first, pa.list_(pa.int64())), pa.array(edits, pa.list_(pa.string()))], ["conv", *_REPORT, "first", "edits"])


class _Repair:
    """Applies edits to the turns of one conversation in order, and digests what comes out."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.position, self.opening = conv, 0, 0
        self.edits, self.at = "", 0
        self.digest = hashlib.sha256()

    def _out(self, role: str, text: str, edit: str) -> tuple:
        self.digest.update(f"{chr(10) if self.position else ''}{role}:{text}".encode())
        self.position += 1
        return self.conv, self.position - 1, role, text, edit, self.digest.copy().hexdigest()

    def _expected(self) -> str:
        return ("user", "assistant")[(self.position - self.opening) % 2]

    def inserted(self) -> Iterator[tuple]:
        while self.edits.startswith("I", self.at):
            self.at += 1
            yield self._out(self._expected(), "", "I")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "D":
            return
        if self.position == 0 and edit == "K" and role.startswith("s"):
            self.opening = 1
        yield self._out(self._expected() if edit == "R" else role, text, edit)


_TURNS = "conv long, position long, role string, text string, edit string, digest string"


def _turns(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 6
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], [field.split()[0] for field in _TURNS.split(", ")])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the turns that pass by; the edits of a block come just before its first turn."""
    repair = _Repair(None)
    for batch in batches:
        out: list[tuple] = []
        for conv, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "edits", "role", "text")), strict=True):
            if edits is None:
                out += repair.turn(role, text)
                continue
            out += repair.inserted()
            if conv != repair.conv:
                repair = _Repair(conv)
            repair.edits, repair.at = edits, 0
        yield _turns(out)
    yield _turns(list(repair.inserted()))


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones.

    Turns are taken by ``turn``, nulls first; those with equal numbers by role,
    then text.  A turn's first fault counts: *blank* (only white space),
    *duplicate* (its role and text came before) or *truncated* (does not end in
    ``.``, ``!`` or ``?``).  Edits are Keep (free), Rerole to user or assistant
    (3), Delete (4; the only choice for blank and duplicate turns) and Insert of
    an empty user or assistant turn (3); a truncated turn that stays costs 3.
    The result has the roles ``(s?(ua)+)?`` by their initials.  Of equally cheap
    repairs the one with the least initials of edits is taken.

    The report has ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
    roles do not follow each other), ``cost`` and ``audit``, the initials of the
    edits.  Repaired turns have ``position``, ``role``, ``text``, ``edit`` and
    ``digest``, the SHA-256 of all lines ``role:text`` up to this turn.

    Null roles and texts count as empty.  Turns with a null ``conv_id`` form a
    conversation of their own.  Other columns are ignored, and an empty table
    gives no rows.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv", "turn", "role", "text")
    rows = written(ordered.withColumn("row", F.monotonically_increasing_id()), "conversation-turns")

    end = F.right(F.rtrim(F.col("text"), F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.greatest(F.lit(1), F.instr(F.lit(_INITIALS[:3]), F.substring("role", 1, 1)))
    known = F.substring("role", 1, 1).isin(*_INITIALS[:3])
    same = [F.xxhash64("conv", "role", "text").alias("same"), F.xxhash64("text", F.lit(0), "role", "conv").alias("too")]
    light = rows.select("conv", "turn", "row", *same, F.when(known, initial).otherwise(4).alias("initial"), fault.alias("fault"))
    first = light.groupBy("same", "too").agg(F.min("row").alias("earlier"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when((F.col("fault") != "blank") & (F.col("row") > F.col("earlier")), "duplicate").otherwise(F.col("fault"))
    code = F.lit(None)
    for name, kinds in _CODES.items():
        code = F.when(fault == name, F.substring(F.lit(kinds), F.col("initial"), F.lit(1))).otherwise(code)
    coded = light.join(first, ["same", "too"], "left").select("conv", "turn", "row", code.alias("code"))

    blocks = coded.groupBy("conv", F.shiftright("row", BLOCK_BITS).alias("block")).agg(
        F.min("row").alias("first"), F.min("turn").alias("least"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).cast("long").alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "code"))), lambda t: t.code), "").alias("codes"),
    )
    columns = "first long, least long, last long, turns long, codes string"
    parsed = blocks.drop("block").mapInArrow(_parse_blocks, f"conv long, {columns}, costs array<long>, edits array<string>")
    whole = parsed.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*[c for c in parsed.columns if c != "conv"]))).alias("blocks"))
    counts = ", ".join(f"{name} long" for name in _REPORT)
    paths = written(whole.mapInArrow(_best_paths, f"conv long, {counts}, first array<long>, edits array<string>"), "conversation-repairs")

    pieces = paths.select("conv", F.inline(F.arrays_zip(F.col("first").alias("row"), "edits"))).select("conv", "row", "edits", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    both = pieces.unionByName(rows.select("conv", "row", F.lit(None).cast("string").alias("edits"), "role", "text"))
    placed = both.repartition("conv").sortWithinPartitions("conv", "row", F.col("edits").isNull())
    repaired = placed.mapInArrow(_apply, _TURNS).withColumnRenamed("conv", conv_id)
    report = paths.select(F.col("conv").alias(conv_id), *_REPORT, F.array_join("edits", "").alias("audit"))
    return report, repaired
