"""User-defined, order-dependent folds per key that stay parallel for hot keys.

A fold is an initial state, a ``step(state, record) -> state`` function and an
associative ``combine(left, right) -> state`` that merges the state of an earlier
run of records with that of a later run.  States are dictionaries that JSON can
hold.  The fold runs in three passes, each on bounded groups:

1. every (key, chunk) group -- at most one chunk of records -- is folded from
   ``init`` in order, giving one state per chunk;
2. per key, the chunk states are combined in chunk order into the state carried
   into each chunk (one small row per chunk);
3. for running values, each chunk is replayed from its carried state, emitting
   the state after every record.

Chunks are contiguous ranges of the order (see ``operators.scans``), so a key
with a third of all records is folded by many tasks.  The per-key functions run
in Python workers through ``applyInPandas``; built-in aggregates
(``operators.scans.running``) remain the faster choice for sums, counts and
extremes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

State = dict


def _ship_by_value() -> None:
    """Let executors unpickle folds without an installed copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Fold:
    init: State
    step: Callable[[State, dict], State]
    combine: Callable[[State, State], State]


def _schema(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def keyed_fold(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    fold: Fold,
    running: bool = False,
) -> DataFrame:
    """Fold each key's records in ``order``; return the final state per key, or the running state per record.

    Output: ``by`` columns plus ``state`` (JSON text); with ``running`` also the
    ``order`` columns, one row per record.  Group columns must not be null.
    """
    _ship_by_value()
    kcols = [f"_chunk{i}" for i in range(len(chunk))]
    d = df.select("*", *[c.alias(k) for c, k in zip(chunk, kcols)])
    record_cols = [c for c in df.columns]
    group_fields = _schema(d, [*by, *kcols])

    def fold_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order))
        state = json.loads(json.dumps(fold.init))
        for rec in pdf[record_cols].to_dict("records"):
            state = fold.step(state, rec)
        head = pdf.iloc[0]
        return pd.DataFrame([{**{c: head[c] for c in [*by, *kcols]}, "state": json.dumps(state)}])

    chunk_schema = T.StructType([*group_fields, T.StructField("state", T.StringType())])
    per_chunk = d.groupBy(*by, *kcols).applyInPandas(fold_chunk, chunk_schema)

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(kcols)
        acc = json.loads(json.dumps(fold.init))
        rows = []
        for rec in pdf.to_dict("records"):
            rows.append({**{c: rec[c] for c in [*by, *kcols]}, "carry": json.dumps(acc), "state": None})
            acc = fold.combine(acc, json.loads(rec["state"]))
        last = rows[-1]
        rows.append({**last, **{k: None for k in kcols}, "carry": None, "state": json.dumps(acc)})
        return pd.DataFrame(rows)

    carry_schema = T.StructType(
        [*_schema(per_chunk, by), *[T.StructField(k, f.dataType) for k, f in zip(kcols, group_fields[len(by):])],
         T.StructField("carry", T.StringType()), T.StructField("state", T.StringType())]
    )
    carried = per_chunk.groupBy(*by).applyInPandas(carry, carry_schema)
    if not running:
        return carried.where(F.col("carry").isNull()).select(*by, "state")

    starts = carried.where(F.col("carry").isNotNull()).select(*by, *kcols, "carry")
    joined = d.join(starts, [*by, *kcols], "inner")

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order))
        state = json.loads(pdf["carry"].iloc[0])
        out = []
        for rec in pdf[record_cols].to_dict("records"):
            state = fold.step(state, rec)
            out.append({**{c: rec[c] for c in [*by, *order]}, "state": json.dumps(state)})
        return pd.DataFrame(out)

    out_schema = T.StructType([*_schema(d, [*by, *order]), T.StructField("state", T.StringType())])
    return joined.groupBy(*by, *kcols).applyInPandas(replay, out_schema)


def ordered_fold(
    df: DataFrame, by: Sequence[str], order: Sequence[str], init: State, step: Callable[[State, dict], State]
) -> DataFrame:
    """Fold each key's records in ``order`` by any ``step``; return ``by`` and the last ``state`` (JSON text).

    For folds that have no ``combine``, whose records can only be taken one after another.  Spark
    sorts each partition, on disk if need be, and streams it through the worker: a task holds
    one batch and one state, however many records a key has.  Group columns must not be null.
    """
    _ship_by_value()
    cloudpickle.register_pickle_by_value(sys.modules[step.__module__])
    columns = df.columns

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for frame in frames:
            done = []
            for values in zip(*(frame[c] for c in columns)):
                record = dict(zip(columns, values))
                here = tuple(record[c] for c in by)
                if here != key:
                    if key is not None:
                        done.append((*key, json.dumps(state)))
                    key, state = here, json.loads(json.dumps(init))
                state = step(state, record)
            yield pd.DataFrame(done, columns=[*by, "state"])
        if key is not None:
            yield pd.DataFrame([(*key, json.dumps(state))], columns=[*by, "state"])

    schema = T.StructType([*_schema(df, by), T.StructField("state", T.StringType())])
    return df.repartition(*by).sortWithinPartitions(*by, *order).mapInPandas(fold, schema)
