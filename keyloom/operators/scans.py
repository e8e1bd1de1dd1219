"""Ordered scans per group that stay parallel when one group is huge.

Running balances, previous values and as-of lookups need each group's records in
order.  A plain window ``partitionBy(group).orderBy(order)`` sends a whole group
to one task; with one account holding a third of a topic that task becomes the
job.  These operators cut each group's order into *chunks* -- contiguous ranges of
the order, such as ``offset >> 16`` within a partition or a time bucket -- and scan
in two levels:

1. inside each (group, chunk) with an ordinary window (bounded work per task);
2. across chunks with a small table of per-chunk summaries, whose running carry
   is joined back on (group, chunk).

A chunk expression must be monotone in the order: every record of an earlier
chunk comes before every record of a later one.  Group columns must not be null.

If ``dedupe`` names the position columns, rows repeating a position are dropped
after the one shuffle and sort on (group, chunk, order) that the local windows need
anyway: copies are neighbours there, so a task holds no table of the positions seen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records per chunk for log-ordered scans: offsets are unique within a partition.
OFFSET_CHUNK_BITS = 16
# Seconds per chunk for time-ordered scans.
TIME_CHUNK_SECONDS = 10


def offset_chunks(bits: int = OFFSET_CHUNK_BITS) -> list[Column]:
    """Chunks of (partition, offset) order: at most ``2**bits`` records each."""
    return [F.col("partition"), F.shiftright(F.col("offset"), bits)]


def time_chunks(ts: str = "timestamp", seconds: int = TIME_CHUNK_SECONDS) -> list[Column]:
    """Chunks of (timestamp, ...) order: fixed time buckets."""
    return [F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")]


def _chunked(df: DataFrame, chunk: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    kcols = [f"_chunk{i}" for i in range(len(chunk))]
    return df.select("*", *[c.alias(k) for c, k in zip(chunk, kcols)]), kcols


def _prepare(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    dedupe: Sequence[str] | None,
    keep: Column | None = None,
) -> tuple[DataFrame, list[str]]:
    d, kcols = _chunked(df, chunk)
    if dedupe:
        rest = [c for c in dedupe if c not in by and c not in order]
        sorted_rows = Window.partitionBy(*by, *kcols).orderBy(*order, *rest)
        position = F.struct(*dedupe)
        d = d.repartition(*by, *kcols).withColumn("_before", F.lag(position).over(sorted_rows))
        d = d.where(~F.col("_before").eqNullSafe(position)).drop("_before")
    if keep is not None:
        # Applied above the deduplication, so the optimizer cannot push it back
        # into (and re-evaluate) the projections that computed its inputs.
        d = d.where(keep)
    return d, kcols


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    aggs: Mapping[str, tuple[str, Column]],
    include_current: bool = True,
    dedupe: Sequence[str] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add running aggregates per group in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``, ``count``,
    ``max`` or ``min``.  With ``include_current`` the current record is included;
    without it the value covers only earlier records (sums and counts start at 0,
    maxima and minima at null).  ``keep`` selects the records to scan, after
    deduplication.
    """
    d, kcols = _prepare(df, by, order, chunk, dedupe, keep)
    end = Window.currentRow if include_current else -1
    w_local = Window.partitionBy(*by, *kcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = d.select(
        "*", *[_LOCAL[kind](col).over(w_local).alias(f"_l_{name}") for name, (kind, col) in aggs.items()]
    )
    # Repeats don't change extremes, so their summary reads the rows before deduplication and reduces map-side.
    extremes = keep is None and all(kind in ("max", "min") for kind, _ in aggs.values())
    summary = (_chunked(df, chunk)[0] if extremes else d).groupBy(*by, *kcols).agg(
        *[_LOCAL[kind](col).alias(f"_s_{name}") for name, (kind, col) in aggs.items()]
    )
    w_carry = Window.partitionBy(*by).orderBy(*kcols).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *by,
        *kcols,
        *[_CARRY[kind](f"_s_{name}").over(w_carry).alias(f"_c_{name}") for name, (kind, _) in aggs.items()],
    )
    joined = local.join(carry, [*by, *kcols], "left")
    outs = []
    for name, (kind, _) in aggs.items():
        lo, ca = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind in ("sum", "count"):
            outs.append((F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))).alias(name))
        elif kind == "max":
            outs.append(F.greatest(lo, ca).alias(name))
        else:
            outs.append(F.least(lo, ca).alias(name))
    keep = [c for c in d.columns if c not in kcols and c not in aggs]
    return joined.select(*keep, *outs)


def previous(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    values: Mapping[str, Column],
    dedupe: Sequence[str] | None = None,
    following: bool = False,
) -> DataFrame:
    """Add, per group in ``order``, the values of the previous record (or the next one).

    Adds one column per entry of ``values`` plus ``has_neighbour``, true when a
    previous (``following=False``) or next (``following=True``) record exists.
    """
    d, kcols = _prepare(df, by, order, chunk, dedupe)
    packed = F.struct(*[c.alias(n) for n, c in values.items()])
    w = Window.partitionBy(*by, *kcols).orderBy(*order)
    shift = F.lead if following else F.lag
    local = d.select("*", shift(packed, 1).over(w).alias("_l_nb"))
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if following else F.max_by
    # The first or last record of a chunk does not change when a position repeats,
    # so the summary reads the rows before deduplication and reduces map-side.
    raw, _ = _chunked(df, chunk)
    summary = raw.groupBy(*by, *kcols).agg(pick(packed, ordering).alias("_s_edge"))
    w_carry = Window.partitionBy(*by).orderBy(*kcols)
    carry = summary.select(*by, *kcols, shift("_s_edge", 1).over(w_carry).alias("_c_nb"))
    joined = local.join(carry, [*by, *kcols], "left")
    nb = F.coalesce(F.col("_l_nb"), F.col("_c_nb"))
    keep = [c for c in d.columns if c not in kcols and c not in values and c != "has_neighbour"]
    return joined.select(*keep, *[nb[n].alias(n) for n in values], nb.isNotNull().alias("has_neighbour"))


def last_marked(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    marker: Column,
    name: str,
    dedupe: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the last non-null ``marker`` at or before each record, per group.

    ``marker`` is a struct that is null on records that set nothing; wrapping a
    value in a struct keeps a null value (a delete) visible as the last state.
    """
    d, kcols = _prepare(df, by, order, chunk, dedupe)
    d = d.withColumn("_marker", marker)
    w_local = Window.partitionBy(*by, *kcols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.select("*", F.last("_marker", ignorenulls=True).over(w_local).alias("_l_m"))
    ordering = F.when(F.col("_marker").isNotNull(), F.struct(*[F.col(c) for c in order]))
    # The last marker of a chunk does not change when a position repeats, so the
    # summary reads the rows before deduplication and reduces map-side.
    raw, _ = _chunked(df, chunk)
    raw = raw.withColumn("_marker", marker)
    summary = raw.groupBy(*by, *kcols).agg(F.max_by("_marker", ordering).alias("_s_m"))
    w_carry = Window.partitionBy(*by).orderBy(*kcols).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*by, *kcols, F.last("_s_m", ignorenulls=True).over(w_carry).alias("_c_m"))
    joined = local.join(carry, [*by, *kcols], "left")
    keep = [c for c in d.columns if c not in kcols and c != "_marker"]
    return joined.select(*keep, F.coalesce(F.col("_l_m"), F.col("_c_m")).alias(name))
