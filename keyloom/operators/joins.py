"""Joins of facts to lookup tables.

* ``small_side_join`` broadcasts a side only after counting it under a limit and
  falls back to a shuffle join beyond it.
* ``lookup_join`` joins facts to a final table (a replay's view of a changelog).
  The table is never broadcast blindly: it grows with the number of keys, so the
  join is planned as a shuffle join and adaptive execution turns it into a
  broadcast when the table's measured size allows, and splits skewed fact
  partitions (a very active key) when it does not.
* ``asof_lookup`` gives each fact the table as it stood when the fact arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators import scans

# Rows under which a counted side may be broadcast.
BROADCAST_MAX_ROWS = 200_000


def small_side_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], how: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows.

    The count is an action on ``small`` alone; use this for reference tables and
    small derived tables, not for sides that take a full scan to produce.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def lookup_join(facts: DataFrame, table: DataFrame, fact_key: Column, how: str = "inner") -> DataFrame:
    """Many-to-one join of facts to a table with one row per ``key``.

    ``how`` is ``inner`` (misses dropped) or ``left`` (misses kept with null table
    columns).  Table columns other than ``key`` are added to the facts.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    t = table.withColumnRenamed("key", "_lookup_key")
    return facts.join(t, fact_key == F.col("_lookup_key"), how).drop("_lookup_key")


def asof_lookup(
    facts: DataFrame,
    table_log: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    chunk: Sequence[Column] | None = None,
    dedupe: Sequence[str] | None = None,
) -> DataFrame:
    """Give each fact the value its key had in ``table_log`` just before the fact.

    ``facts`` and ``table_log`` share the columns ``key``, ``order`` and ``value``
    (facts may carry more).  Both are put in one order; a fact sees the last table
    record before it.  A table record with a null value is a delete, so the fact
    then sees null, exactly as when the key has no record yet.  Later table records
    never change an earlier fact.  Work is spread by ``chunk`` (time buckets by
    default), so a very active key is scanned by many tasks.  ``dedupe`` names
    position columns present on both sides; repeated positions are then dropped
    inside the scan's own shuffle instead of in a shuffle of their own.
    """
    side = F.col("_side")
    shared = list(dict.fromkeys([key, *order, *(dedupe or [])]))
    fact_only = [(c, t) for c, t in facts.dtypes if c not in shared]
    log = table_log.select(
        *shared,
        F.lit(0).alias("_side"),
        F.struct(F.col(value).alias("v")).alias("_rec"),
        *[F.lit(None).cast(t).alias(c) for c, t in fact_only],
    )
    fx = facts.select(
        *shared, F.lit(1).alias("_side"), F.lit(None).cast("struct<v:string>").alias("_rec"), *[c for c, _ in fact_only]
    )
    both = log.unionByName(fx)
    full_order = [order[0], "_side", *order[1:]]
    scanned = scans.last_marked(
        both,
        by=[key],
        order=full_order,
        chunk=list(chunk) if chunk is not None else scans.time_chunks(order[0]),
        marker=F.col("_rec"),
        name="_seen",
        dedupe=dedupe,
    )
    return scanned.where(side == 1).select(*facts.columns, F.col("_seen.v").alias(out))
