"""Exact row-count windows over series of any size.

A window partitioned by ticker alone puts a whole series in one task, so one
ticker holding a large share of the rows would stall the job.  ``on_series``
therefore measures the longest series first.  When every series fits in a
chunk, the plain window per series is bounded and costs a single shuffle.
Otherwise:

* ``compact_positions`` gives every distinct row the position of its first
  copy in its series.  Repeated rows are counted map-side, prefix sums run per
  year block and then over the small per-block table, so no task holds a
  whole series.
* ``with_halos`` cuts each series into chunks of a fixed number of rows.  Each
  chunk also receives the few rows before and after it that its windows
  reach.  Copies travel as position ranges and are regenerated after the
  shuffle on ``(ticker, chunk)``, which is the partitioning the windows need.
* Windows partitioned by ``(ticker, chunk)`` and ordered by position then give
  exactly the values a whole-series window gives on the chunk's own rows.

``positions`` expands every row with its position for consumers that need
one per row, such as the time-ordered split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POS = "_pos"
LEN = "_len"
CHUNK = "_chunk"
CORE = "_core"

# Rows per chunk; most series fit in one chunk and then carry no halo rows.
DEFAULT_CHUNK_ROWS = 1 << 17
# Repeated rows are regenerated in pieces of at most this many rows.
COPY_PIECE_ROWS = 1 << 16
# Block of a row whose order column is NULL: before every real year.
_NULL_BLOCK = -(2**31)


def year_block(col: str) -> Column:
    """Calendar year of a date or timestamp column; NULLs first, like an ascending sort."""
    return F.coalesce(F.year(col), F.lit(_NULL_BLOCK))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def compact_positions(df: DataFrame, by: Sequence[str], order: Sequence[str], block: Column | None = None) -> DataFrame:
    """One row per distinct row with ``_k`` (its copies), ``_start`` (position of the first copy) and ``_len``.

    The copies of a row occupy positions ``[_start, _start + _k)`` of their
    series under ``order``.  ``block`` must not decrease along ``order``
    (default: the year of the first order column).
    """
    by, order = list(by), list(order)
    block = block if block is not None else year_block(order[0])
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k")).withColumn("_block", block)

    per_block = distinct.groupBy(*by, "_block").agg(F.sum("_k").alias("_bk"))
    series = Window.partitionBy(*by)
    running = series.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_block.select(
        *by,
        "_block",
        (F.sum("_bk").over(running) - F.col("_bk")).alias("_boff"),
        F.sum("_bk").over(series).alias(LEN),
    )
    within = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = _null_safe_join(distinct.withColumn("_ioff", F.sum("_k").over(within) - F.col("_k")), offsets, [*by, "_block"])
    return starts.select(*df.columns, "_k", (F.col("_boff") + F.col("_ioff")).alias("_start"), LEN)


def pieces(start: Column, count: Column, size: int, marks: Sequence[int], extra: Sequence[Column] = ()) -> Column:
    """``[lo, hi)`` sub-ranges of ``[start, start + count)``, cut at every ``c * size + m`` and at ``extra``."""
    end = start + count
    single = F.array(F.struct(start.alias("lo"), end.alias("hi")))
    size_l = F.lit(size).cast("long")
    first, last = F.floor(start / size_l), F.floor((end - 1) / size_l)
    periodic = F.flatten(F.transform(F.sequence(first, last), lambda c: F.array(*[c * size_l + F.lit(m).cast("long") for m in marks])))
    cuts = F.concat(periodic, F.array(*[x.cast("long") for x in extra])) if extra else periodic
    inner = F.filter(cuts, lambda x: (x > start) & (x < end))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array(start, end), inner)))
    cut = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.struct(F.element_at(bounds, i).alias("lo"), F.element_at(bounds, i + 1).alias("hi")),
    )
    # A single row needs no cutting; the array functions above then never run for it.
    if extra:
        return cut
    return F.when(count == 1, single).otherwise(cut)


def _expand(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Regenerate one row per position of each ``[_lo, _hi)`` piece."""
    return df.select(*keep, F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias(POS))


def with_halos(compact: DataFrame, by: Sequence[str], back: int, ahead: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Rows with ``_pos`` in chunks, clustered by ``(by, _chunk)``; rows near a chunk edge also go to the neighbour.

    ``_core`` marks a row in its own chunk.  The last ``back`` rows of a chunk
    also go to the next chunk and the first ``ahead`` rows to the previous one.
    Copies travel as ``[lo, hi)`` pieces that never cross a chunk or halo edge
    and are regenerated after the shuffle, so a large group of copies is spread
    over the chunks it spans.
    """
    if chunk_rows < max(back, ahead, 1):
        raise ValueError("a chunk must hold at least as many rows as its halos")
    cols = [c for c in compact.columns if c not in ("_k", "_start")]
    size = F.lit(chunk_rows).cast("long")
    split = compact.select(*cols, F.explode(pieces(F.col("_start"), F.col("_k"), chunk_rows, [0, ahead, chunk_rows - back])).alias("_p"))
    split = split.select(*cols, F.col("_p.lo").alias("_lo"), F.col("_p.hi").alias("_hi"))
    c = F.floor(F.col("_lo") / size).cast("long")
    r = F.col("_lo") - c * size

    def entry(chunk: Column, core: bool) -> Column:
        return F.struct(chunk.alias("c"), F.lit(core).alias("core"))

    entries = F.array(
        entry(c, True),
        F.when((r >= size - back) & ((c + 1) * size < F.col(LEN)), entry(c + 1, False)),
        F.when((r < ahead) & (c > 0), entry(c - 1, False)),
    )
    placed = split.withColumn("_e", F.explode(F.array_compact(entries)))
    placed = placed.withColumn(CHUNK, F.col("_e.c")).withColumn(CORE, F.col("_e.core")).drop("_e")
    shuffled = placed.repartition(*[F.col(b) for b in by], F.col(CHUNK))
    return _expand(shuffled, [*cols, CHUNK, CORE])


def positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    cuts: Sequence[Column] = (),
    copy_piece_rows: int = COPY_PIECE_ROWS,
) -> DataFrame:
    """Every row with ``_pos`` (0-based position in its series under ``order``) and ``_len``.

    Copies are regenerated in pieces of at most ``copy_piece_rows`` (also cut
    at the positions ``cuts``) after a shuffle on the piece, so a large group
    of copies is spread over tasks.
    """
    compact = compact_positions(df, by, order)
    keep = [*df.columns, LEN]
    extra_cols = {f"_cut{i}": c for i, c in enumerate(cuts)}
    split = compact.withColumns(extra_cols) if extra_cols else compact
    split = split.select(
        *keep, F.explode(pieces(F.col("_start"), F.col("_k"), copy_piece_rows, [0], [F.col(n) for n in extra_cols])).alias("_p")
    )
    split = split.select(*keep, F.col("_p.lo").alias("_lo"), F.col("_p.hi").alias("_hi"))
    return _expand(split.repartition(*[F.col(b) for b in by], F.col("_lo")), keep)


def chunk_window(by: Sequence[str] = ("ticker",)) -> WindowSpec:
    """The window that replaces ``partitionBy(by).orderBy(time)`` on chunked rows."""
    return Window.partitionBy(*by, CHUNK).orderBy(POS)


def longest_series(df: DataFrame, by: Sequence[str] = ("ticker",)) -> int:
    """Rows in the longest series (one small aggregate job; 0 for no rows)."""
    longest = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    return int(longest or 0)


def on_series(
    df: DataFrame,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    back: int,
    ahead: int = 0,
    by: Sequence[str] = ("ticker",),
    order: Sequence[str] = ("date", "seq"),
    chunk_rows: int | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Apply ``compute(rows, window)`` to every series with exact results at any series size.

    ``back`` and ``ahead`` bound how many rows any output value looks behind
    and ahead of its row, through every chained window.  When no series is
    longer than ``chunk_rows`` (default ``DEFAULT_CHUNK_ROWS``; ``longest`` is
    measured here when not given), a plain window per series is bounded and
    needs a single shuffle, so it is used; otherwise the series are chunked.
    """
    chunk_rows = chunk_rows or DEFAULT_CHUNK_ROWS
    if longest is None:
        longest = longest_series(df, by)
    if longest <= chunk_rows:
        return compute(df, Window.partitionBy(*by).orderBy(*order))
    framed = with_halos(compact_positions(df, by, order), by, back, ahead, chunk_rows)
    out = compute(framed, chunk_window(by))
    return out.where(F.col(CORE)).drop(POS, LEN, CHUNK, CORE)
