"""A user's fold over a stream: each key keeps a value that its records change one after another.

The keys are dealt to buckets, and a bucket is what one Python call handles: its new records of a micro-batch, and a map of
the values of its keys in the state store. So the time of a micro-batch doesn't grow with a call for each key, and
only the keys that have new records are read and written. Needs the RocksDB state store and the protobuf package.

Repeated records are dropped by a bit for each offset, so what a stream has seen takes little state.

This module imports nothing from the package, so it can be shipped to executors by value.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: State-store settings: the store that the fold needs, writing only what changed after each micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Offsets whose bits are one value in the state store.
SPAN = 2**16


class FirstSeen(StatefulProcessor):
    """Passes on the first record of each offset in a span of offsets."""

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", T.StructType([T.StructField("bits", T.BinaryType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = self.seen.get()
        seen = np.unpackbits(np.frombuffer(zlib.decompress(bytes(found[0])), np.uint8)).astype(bool) if found else np.zeros(SPAN, bool)
        for frame in rows:
            at = frame["at"].to_numpy()
            new = ~seen[at] & ~frame["at"].duplicated().to_numpy()
            seen[at] = True
            yield frame.loc[new, self.columns]
        self.seen.update((zlib.compress(np.packbits(seen).tobytes(), 1),))

    def close(self) -> None:
        pass


def first_seen(rows: DataFrame, position: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the stream's records, one for each ``position``, whose last field is the offset.

    Numbers in ``columns`` are never null. Needs the same state store as ``fold_stream``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    *log, offset = position
    out = T.StructType([rows.schema[c] for c in columns])
    at = F.coalesce(F.pmod(offset, F.lit(SPAN)), F.lit(0)).cast("int").alias("at")
    # As strings, which may be null in Python where numbers may not.
    span = [F.col(c).cast("string").alias(c) for c in log] + [F.floor(F.col(offset) / SPAN).cast("string").alias("span")]
    spans = rows.select(*span, at, *columns)
    return spans.groupBy(*log, "span").transformWithStateInPandas(FirstSeen(list(columns)), out, "append", "none")


class KeyedFold(StatefulProcessor):
    def __init__(self, key: str, order: list[str], start: dict, step: Callable[[dict, dict], dict], kept: T.StructType, columns: list[str], running: bool, once: bool):
        self.key, self.order, self.start, self.step = key, order, start, step
        self.kept, self.columns, self.running, self.once = kept, columns, running, once

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.values = handle.getMapState("values", T.StructType([T.StructField("key", T.StringType())]), self.kept)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(rows), ignore_index=True).sort_values([self.key, *self.order])
        records = [dict(zip(self.columns, values)) for values in zip(*(frame[c].tolist() for c in self.columns))]
        names, out = list(self.start), []
        for at, record in enumerate(records):
            name = record[self.key]
            if at == 0 or records[at - 1][self.key] != name:
                found = self.values.getValue((name,))
                state = dict(zip(names, found)) if found else dict(self.start)
                last = tuple(found[len(names) :]) if found else None
                changed = False
            position = tuple(record[c] for c in self.order)
            if not self.once or last is None or position > last:
                state, last, changed = self.step(state, record), position if last is None else max(last, position), True
                if self.running:
                    out.append({**record, **state})
            if changed and (at + 1 == len(records) or records[at + 1][self.key] != name):
                self.values.updateValue((name,), (*(state[c] for c in names), *last))
                if not self.running:
                    out.append({**record, **state})
        yield pd.DataFrame(out, columns=[*self.columns, *names])

    def close(self) -> None:
        pass


def fold_stream(
    rows: DataFrame, key: str, order: Sequence[str], start: dict, step: Callable[[dict, dict], dict], state: str,
    running: bool = True, once: bool = True, buckets: int = 64,
) -> DataFrame:
    """Fold each key's records of the stream ``rows`` in ``order``, from ``start`` by ``step(value, record) -> value``.

    ``state`` declares the fields of the value, as in ``"balance long, applied boolean"``. Returns the columns of ``rows`` and the value's fields
    after each record, or with ``running=False`` after a key's last record in the micro-batch.

    With ``once``, a key's records must arrive in ``order``, and one at or before the last position folded is a repeat and
    changes nothing, so repeats need no other state. Without it, ``step`` sees every record and tells late ones itself. ``key`` is a
    string and, like numbers in ``rows``, never null. ``buckets`` is fixed when the query first starts.
    """
    for module in (__name__, step.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
    declared = T.StructType.fromDDL(state)
    if [f.name for f in declared] != list(start):
        raise ValueError("start and state must name the same fields in the same order")
    last = [T.StructField(f"last_{c}", rows.schema[c].dataType) for c in order]
    processor = KeyedFold(key, list(order), start, step, T.StructType([*declared, *last]), rows.columns, running, once)
    out = T.StructType([*(T.StructField(f.name, f.dataType) for f in rows.schema), *declared])
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    return rows.withColumn("bucket", bucket).groupBy("bucket").transformWithStateInPandas(processor, out, "append", "none")
