"""Topic records: the envelope schema, reading, replaying and writing topic folders.

A landed topic is a table of envelope rows.  ``(topic, partition, offset)`` is a
record's position; landing is at least once, so a position may occur in several
identical rows and every job that counts records first keeps one row per position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic folder or file with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topics(spark: SparkSession, paths: Iterable[str], starting: str = "earliest") -> DataFrame:
    """Read several topics as one bounded table of records (a subscription).

    ``starting="earliest"`` returns every record; ``"latest"`` starts after the last
    record of every partition, which for a bounded read returns nothing.
    """
    frames = [read_topic(spark, p) for p in paths]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    if starting == "latest":
        return out.where(F.lit(False))
    if starting != "earliest":
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    return out


def distinct_positions(df: DataFrame) -> DataFrame:
    """Keep one row per record position.

    Copies of a position are identical rows, so on a projection that keeps the
    position this is ``distinct()``: a hash aggregate with a map-side partial step.
    Use ``dropDuplicates(POSITION)`` instead when a filter on computed columns
    follows, so the filter is not pushed back into the computation.
    """
    return df.distinct()


def replay_partition(
    df: DataFrame, partition: int, start_offset: int, max_records: int | None = None
) -> DataFrame:
    """Bounded replay of one partition from ``start_offset`` inclusive (assign + seek + poll).

    The partition and offset predicates reach the Parquet scan.  ``max_records`` is
    the size of one poll and keeps the smallest distinct offsets: a ``dense_rank``
    filter, which Spark evaluates as a per-task group limit before the single
    ordering step, so only about ``max_records`` rows per task move.
    """
    rows = df.where((F.col("partition") == partition) & (F.col("offset") >= start_offset))
    if max_records is not None:
        rank = F.dense_rank().over(Window.orderBy("offset"))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= max_records).drop("_rank")
    return rows.distinct()


def replay_from_time(df: DataFrame, start: Column) -> DataFrame:
    """Replay every partition from its first record produced at or after ``start``.

    Per partition the start offset is the smallest offset whose timestamp is at or
    after ``start``; later records are returned even when their timestamp is older.
    The start offsets form a table with one row per topic partition -- bounded by
    the topic's partition count, not by its records -- so it is broadcast.
    """
    starts = (
        df.where(F.col("timestamp") >= start)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    out = df.join(F.broadcast(starts), ["topic", "partition"], "inner")
    return out.where(F.col("offset") >= F.col("_start")).select(*df.columns).distinct()


def key_partition(key: Column, partitions: int) -> Column:
    """Sink partition of a key: records of one key always share a partition.

    A null key (an unkeyed record) goes to partition 0.
    """
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(partitions)), F.lit(0)).cast("int")


def write_topic(
    df: DataFrame,
    path: str,
    topic: str,
    partitions: int,
    order: list[Column],
    mode: str = "append",
) -> None:
    """Append keyed records (columns ``key``, ``value``, ``timestamp``) to a topic folder.

    Records are hashed to ``partitions`` sink partitions by key and get offsets that
    rise with ``order`` inside each sink partition and continue after the offsets
    already in the folder.  Offsets are unique and increasing but not dense, as in a
    broker log with transaction markers: they come from ``monotonically_increasing_id``
    after a range partitioning on (sink partition, order), so no single task has to
    number a whole partition.  A null ``value`` is written as a delete record.
    """
    spark = df.sparkSession
    staged = df.select(
        "key",
        "value",
        "timestamp",
        key_partition(F.col("key"), partitions).alias("partition"),
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
    )
    from keyloom.sources.documents import exists

    base = None
    if mode == "append" and exists(spark, path):
        # One row per sink partition: bounded by ``partitions``, so it is broadcast.
        existing = read_topic(spark, path)
        base = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
    order_cols = ["partition"] + [f"_o{i}" for i in range(len(order))]
    ranged = staged.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = ranged.withColumn("_seq", F.monotonically_increasing_id())
    if base is not None:
        numbered = numbered.join(F.broadcast(base), "partition", "left")
        offset = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_seq")
    else:
        offset = F.col("_seq")
    out = numbered.select(
        "key", "value", F.lit(topic).alias("topic"), "partition", offset.alias("offset"), "timestamp"
    )
    out.write.mode("append" if mode == "append" else "errorifexists").parquet(path)


def compact(df: DataFrame) -> DataFrame:
    """Keep only the last record of every non-null key, by (partition, offset).

    A delete marker (null value) that is a key's last record stays, at its original
    position.  ``max_by`` over a struct of the whole record reduces map-side, so a
    key with a third of all records costs no more than any other key.
    """
    rec = F.struct(*[F.col(c) for c in ENVELOPE_COLUMNS])
    last = (
        df.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(rec, F.struct("partition", "offset")).alias("r"))
    )
    return last.select("r.*")

